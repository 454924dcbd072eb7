"""Repair of damaged conversations: the cheapest edits that restore the order of roles.

A sound conversation is empty or one optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted, or inserted with an empty text, each
at a cost. The cheapest edits are found by depth-first branch and bound. A search node is a number
of turns read and the role state reached. The search keeps its open nodes on an explicit stack and
drops a branch when its cost plus a lower bound for the turns left exceeds the best complete repair,
or when the same node was reached before by edits that are no worse. It ends when no branch is left,
so the result is proved best.

A conversation may hold a large part of all turns. So turns are sorted into blocks over the whole
cluster; the search runs on each block from every role state, and the few results of the blocks
are joined in pairs. Only codes of one letter a turn meet there. The texts move once, at the end,
where each conversation streams past its list of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.graph import stored

#: Turns that one search covers. Longer conversations are searched in parts.
BLOCK = 512

#: Role states: nothing yet, after a system turn, after a user turn, after an assistant turn.
_STATES = range(4)
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WANTED = {0: "u", 1: "u", 2: "a", 3: "u"}
_COMPLETE = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}

_FILLED = r"[^\x20\x09-\x0D]"


class Costs(NamedTuple):
    """Costs of the edits; an insertion must cost something. ``cut_off`` is added for a truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5


def _choices(turn: str, state: int, costs: Costs) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of each edit that a turn (role and fault) allows."""
    role, fault = turn
    found = [("D", costs.delete, state)]
    if fault != "x":
        more = costs.cut_off if fault == "t" else 0
        if (state, role) in _NEXT:
            found.append(("K", more, _NEXT[state, role]))
        found.append(("R", costs.rerole + more, _NEXT[state, _WANTED[state]]))
    return found


def _suffix_bounds(turns: list[str], end: int, costs: Costs) -> list[list[float]]:
    """For each number of turns read and each state: no edits of the turns left reach ``end`` for less."""
    bounds: list[list[float]] = [[inf] * 4 for _ in range(len(turns) + 1)]
    bounds[-1][end] = 0
    for i in range(len(turns), -1, -1):
        here = bounds[i]
        if i < len(turns):
            for s in _STATES:
                here[s] = min(cost + bounds[i + 1][after] for _, cost, after in _choices(turns[i], s, costs))
        for _ in _STATES:
            for s in _STATES:
                here[s] = min(here[s], costs.insert + here[_NEXT[s, _WANTED[s]]])
    return bounds


@lru_cache(maxsize=1 << 14)
def cheapest_edits(code: str, costs: Costs = Costs()) -> list[dict[int, tuple[int, str]]]:
    """For each role state before the turns: the cheapest edits for each state that can follow them.

    ``code`` has two characters a turn: its role's initial (s, u, a or another) and its fault
    (``x``: must go, ``t``: truncated, ``.``: none). Edits are letters in order: K keep, R new role,
    D delete, I insert. Of equally cheap edits, the first in ASCII order counts.
    """
    turns = [code[i : i + 2] for i in range(0, len(code), 2)]
    out: list[dict[int, tuple[int, str]]] = [{} for _ in _STATES]
    for end in _STATES:
        bounds = _suffix_bounds(turns, end, costs)
        for start in _STATES:
            if bounds[0][start] < inf:
                out[start][end] = _search(turns, start, end, bounds, costs)
    return out


def _search(turns: list[str], start: int, end: int, bounds: list[list[float]], costs: Costs) -> tuple[int, str]:
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, edits, i, state = stack.pop()
        least = cost + bounds[i][state]
        if least == inf or best is not None and (least, edits) > (best[0], best[1][: len(edits)]):
            continue
        known = reached.get((i, state))
        if known is not None and known <= (cost, edits):
            continue
        reached[i, state] = (cost, edits)
        if i == len(turns) and state == end:
            best = min(best or (cost, edits), (cost, edits))
            continue
        branches = [(cost + costs.insert, edits + "I", i, _NEXT[state, _WANTED[state]])]
        if i < len(turns):
            branches += [(cost + more, edits + letter, i + 1, after) for letter, more, after in _choices(turns[i], state, costs)]
        # the most promising branch, and of equal ones the first in ASCII order, is searched first
        stack.extend(sorted(branches, key=lambda b: (b[0] + bounds[b[2]][b[3]], b[1]), reverse=True))
    return best


def _joined(left: list[dict], right: list[dict]) -> list[dict]:
    """The results of two neighbouring blocks as those of one block."""
    out = []
    for first in left:
        best: dict[int, tuple[int, str]] = {}
        for middle, (cost, edits) in first.items():
            for end, (more, rest) in right[middle].items():
                found = (cost + more, edits + rest)
                if end not in best or found < best[end]:
                    best[end] = found
        out.append(best)
    return out


def _complete(ends_of: list[dict]) -> tuple[int, str]:
    """The cheapest edits that make the turns a whole conversation."""
    return min(ends_of[0][end] for end in _COMPLETE if end in ends_of[0])


def _prepared(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, nulls of the last two as one space, and the text's digest."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))


def judged_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, digest and fault of every turn, without the texts.

    The first fault of a turn counts: ``blank`` (only white space), ``duplicate`` (role and text
    seen earlier in the conversation), ``truncated`` (no full stop, exclamation or question mark at
    the end); null if there is none.
    """
    text = F.col("text")
    rows = _prepared(turns).select(
        "conv_id", "turn", "role", "digest", (~text.rlike(_FILLED)).alias("blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z")).alias("open"))
    # equal turns are counted before they meet, so a text repeated very often stays one row a turn
    keys = ["conv_id", "turn", "role", "digest"]
    counted = stored(rows.groupBy(*keys, "blank", "open").agg(F.count("*").alias("copies")), "turns")
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    first = counted.groupBy("conv_id", "role", "digest").agg(F.min(when).alias("first"))
    same = F.expr("a.conv_id <=> b.conv_id and a.role = b.role and a.digest = b.digest")
    seen = counted.alias("a").join(first.alias("b"), same).select("a.*", (F.col("first.turn").eqNullSafe(F.col("turn"))).alias("is_first"))
    each = seen.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    fault = (F.when(F.col("blank"), "blank").when(~F.col("is_first") | (F.col("copy") > 1), "duplicate")
             .when(F.col("open"), "truncated"))
    return each.select(*keys, "copy", fault.alias("fault"))


_PART = "conv_id {0}, known boolean, turn long, role string, digest binary, copy int, first string, last string, illegal long, edits string, cost long, audit string"


def _search_blocks(costs: Costs):
    letter = {"blank": "x", "duplicate": "x", "truncated": "t", None: "."}

    def block(rows: list[dict]) -> dict:
        roles = [r["role"][:1] for r in rows]
        legal = sum(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        code = "".join((r if r and r in "sua" else "?") + letter[row["fault"]] for r, row in zip(roles, rows))
        ends_of = cheapest_edits(code, costs)
        found = [[(end, *best) for end, best in sorted(ends.items())] for ends in ends_of]
        cost, audit = _complete(ends_of)
        edits = ";".join(",".join(f"{e}{cost}{done}" for e, cost, done in ends) for ends in found)
        at = rows[0]
        return {k: at[k] for k in ("conv_id", "turn", "role", "digest", "copy")} | {
            "known": at["turn"] is not None, "first": roles[0], "last": roles[-1], "illegal": len(rows) - 1 - legal, "edits": edits,
            "cost": cost, "audit": audit}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if held and (held[0]["conv_id"] != row["conv_id"] or len(held) == BLOCK):
                    out.append(block(held))
                    held = []
                held.append(row)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_part_schema(batch))
        if held:
            yield pa.RecordBatch.from_pylist([block(held)], schema=_part_schema(batch))

    return run


def _part_schema(batch: pa.RecordBatch) -> pa.Schema:
    kinds = {"known": pa.bool_(), "turn": pa.int64(), "copy": pa.int32(), "digest": pa.binary(), "illegal": pa.int64(), "cost": pa.int64()}
    names = ["conv_id", "known", "turn", "role", "digest", "copy", "first", "last", "illegal", "edits", "cost", "audit"]
    return pa.schema([(n, batch.schema.field(n).type if n == "conv_id" else kinds.get(n, pa.string())) for n in names])


def _read_edits(text: str) -> list[dict]:
    out = []
    for ends in text.split(";"):
        best = {}
        for item in ends.split(","):
            digits = len(item) - len(item[1:].lstrip("0123456789"))
            best[int(item[0])] = (int(item[1:digits]), item[digits:])
        out.append(best)
    return out


def _join_blocks(parts: pd.DataFrame) -> pd.DataFrame:
    parts = parts.sort_values(["known", "turn", "role", "digest", "copy"], kind="stable")
    first, last = parts["first"].tolist(), parts["last"].tolist()
    illegal = int(parts["illegal"].sum()) + sum(a + b not in ("su", "ua", "au") for a, b in zip(last, first[1:]))
    tables = [_read_edits(e) for e in parts["edits"]]
    while len(tables) > 1:
        tables = [_joined(*tables[i : i + 2]) if i + 1 < len(tables) else tables[i] for i in range(0, len(tables), 2)]
    cost, edits = _complete(tables[0])
    return pd.DataFrame({"conv_id": parts["conv_id"].iloc[:1].to_numpy(), "illegal": [illegal], "cost": [cost], "audit": [edits]})


def repair_plans(judged: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """conv_id, illegal, cost and audit: the cheapest edits of each conversation.

    ``judged`` comes from ``judged_turns``, written before. ``illegal`` counts neighbours whose
    roles may not follow each other. Turns run in ascending order, nulls first, and equal ones by role.
    """
    kind = judged.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "copy"]
    blocks = judged.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = stored(blocks.mapInArrow(_search_blocks(costs), _PART.format(kind)), "blocks")
    columns = ("illegal", "cost", "audit")
    sizes = parts.groupBy("conv_id").agg(F.count("*").alias("blocks"), *[F.max(c).alias(c) for c in columns])
    long = parts.alias("p").join(sizes.where("blocks > 1").alias("s"), F.expr("p.conv_id <=> s.conv_id"), "left_semi")
    joined = long.groupBy("conv_id").applyInPandas(_join_blocks, f"conv_id {kind}, illegal long, cost long, audit string")
    return sizes.where("blocks = 1").select("conv_id", *columns).unionByName(joined)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text of every turn of the repaired conversations.

    All turns of a conversation follow each other in one partition, in order. They stream past its
    edits, so memory holds one letter a turn and a batch of texts.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    texts = _prepared(turns).withColumn("audit", F.lit(None).cast("string"))
    both = texts.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "digest")
    columns = ordered.select("conv_id", "role", "text", "audit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, at, place, state = None, "", 0, 0, 0

        def inserted() -> Iterator[dict]:
            nonlocal at, place, state
            while at < len(edits) and edits[at] == "I":
                wanted = _WANTED[state]
                yield {"conv_id": conv, "place": place, "role": _ROLES[wanted], "text": ""}
                at, place, state = at + 1, place + 1, _NEXT[state, wanted]

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["audit"] is not None:
                    conv, edits, at, place, state = row["conv_id"], row["audit"], 0, 0, 0
                    out.extend(inserted())
                    continue
                edit = edits[at]
                at += 1
                if edit != "D":
                    step = row["role"][:1] if edit == "K" else _WANTED[state]
                    role = row["role"] if edit == "K" else _ROLES[step]
                    out.append({"conv_id": conv, "place": place, "role": role, "text": row["text"]})
                    place, state = place + 1, _NEXT[state, step]
                out.extend(inserted())
            if out:
                fields = [("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema(fields))

    return columns.mapInArrow(run, f"conv_id {kind}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of the ``role:text`` lines, for turns ordered as ``repaired_turns`` gives them."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            out = []
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("sha256", pa.string())])
            for row in batch.to_pylist():
                line = f"{row['role']}:{row['text']}".encode()
                if row["place"] == 0:
                    if digest is not None:
                        out.append({"conv_id": conv, "sha256": digest.hexdigest()})
                    conv, digest = row["conv_id"], hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "sha256": digest.hexdigest()}], schema=schema)

    return repaired.mapInArrow(run, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): faults, edits and result.

    conv_id; gaps (turn numbers missing between the smallest and the largest); blank, duplicate and
    truncated (turns with that fault); illegal, cost and audit as in ``repair_plans``; and
    repaired_sha256, the digest of the repaired ``role:text`` lines. Null roles and texts count as
    one space, null turn numbers come first and make no gaps, and a null conv_id is a conversation
    too. Repeated rows are duplicates of the first. Other columns are ignored.
    """
    judged = stored(judged_turns(turns), "judged")
    plans = stored(repair_plans(judged, costs), "plans")
    digests = conversation_digests(repaired_turns(turns, plans))
    distinct = judged.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    faults = judged.groupBy("conv_id").agg(*[_count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    rows = distinct
    for part in (faults, plans, digests):
        rows = rows.unionByName(part, allowMissingColumns=True)
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return rows.groupBy("conv_id").agg(*[F.max(n).alias(n) for n in names],
                                       F.coalesce(F.max("sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))
