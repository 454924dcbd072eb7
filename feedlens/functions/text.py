"""Text expressions for posts: keyword mentions, space tokens and hashtags."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Car brands tracked by default.
DEFAULT_KEYWORDS = ("bmw", "volkswagen", "audi")

_WORD_CHARS = "A-Za-z0-9_"


def _quote(keyword: str) -> str:
    """Escape a keyword for a Java regular expression, character by character."""
    out = []
    for ch in keyword:
        if ch.isascii() and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def keyword_pattern(keywords: Sequence[str]) -> str:
    """A regex that finds any keyword as a whole word, ignoring ASCII case.

    Whole word means no ASCII letter, digit or underscore directly before or after, so
    ``#BMW``, ``Audi,`` and ``bmw's`` match while ``audio``, ``bmwfan`` and ``#bmw2`` do not.
    """
    alternatives = "|".join(_quote(k) for k in sorted(set(keywords), key=lambda k: (-len(k), k)))
    return f"(?i)(?<![{_WORD_CHARS}])(?:{alternatives})(?![{_WORD_CHARS}])"


def mentions_any(text: Column, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> Column:
    """True when ``text`` mentions a keyword; null text never does; no keywords keep all."""
    if not keywords:
        return F.lit(True)
    return F.coalesce(text.rlike(keyword_pattern(keywords)), F.lit(False))


def space_tokens(text: Column) -> Column:
    """Tokens between single spaces, empty tokens included (split at U+0020 only)."""
    return F.split(text, " ", -1)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The longest runs of ASCII letters, digits, underscores and non-ASCII characters, in lower case."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(rf"[{_WORD_CHARS}[^\x00-\x7F]]+"), F.lit(0))
