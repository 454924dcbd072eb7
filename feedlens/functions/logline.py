"""The access-log line grammar as Spark column expressions.

A line is ``host ident user [time zone] "method target protocol" code size``, matched from
the start of the line; whatever follows the size digits (such as the referrer and agent of
the combined format) is ignored. Everything is evaluated by Java regular expressions inside
whole-stage code generation, so the semantics of ``\\S``, ``\\s``, ``\\w`` and ``\\d`` are
Java's ASCII classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common log format; groups: 1 host, 2 ident, 3 user, 4 date time with zone,
# 5 method, 6 target, 7 protocol, 8 three-digit status, 9 size digits.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'
)

# Output column names of the typed log table, in group order.
FIELD_NAMES = (
    "ip_address",
    "client_identd",
    "user_id",
    "date_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
)

TYPED_COLUMNS = ("line_id",) + FIELD_NAMES


def _group(value: Column, index: int) -> Column:
    return F.regexp_extract(value, ACCESS_LOG_PATTERN, index)


def content_size(value: Column) -> Column:
    """The size digits as BIGINT; null when the line does not match or the size overflows."""
    return _group(value, 9).try_cast("bigint")


def is_valid_line(value: Column) -> Column:
    """True when the line follows the grammar and its size fits a signed 64-bit integer.

    A failed match yields an empty size, and ``try_cast`` turns both that and an
    overflowing digit run into null, so one regex evaluation decides validity.
    """
    return F.coalesce(content_size(value).isNotNull(), F.lit(False))


def field_exprs(value: Column) -> dict[str, Column]:
    """The nine typed fields of a line, unnamed, keyed by ``FIELD_NAMES``."""
    exprs = {name: _group(value, i + 1) for i, name in enumerate(FIELD_NAMES[:7])}
    exprs["response_code"] = _group(value, 8).try_cast("int")
    exprs["content_size"] = content_size(value)
    return exprs


def parsed_fields(value: Column) -> list[Column]:
    """The nine typed fields of a line, named as in ``FIELD_NAMES``."""
    return [expr.alias(name) for name, expr in field_exprs(value).items()]


def format_line(
    ip_address: Column | str = "ip_address",
    client_identd: Column | str = "client_identd",
    user_id: Column | str = "user_id",
    date_time: Column | str = "date_time",
    method: Column | str = "method",
    endpoint: Column | str = "endpoint",
    protocol: Column | str = "protocol",
    response_code: Column | str = "response_code",
    size: Column | str = "content_size",
) -> Column:
    """A typed record back as a common-log line, without any referrer or agent tail."""
    return F.format_string(
        '%s %s %s [%s] "%s %s %s" %d %d',
        ip_address, client_identd, user_id, date_time, method, endpoint, protocol,
        response_code, size,
    )
