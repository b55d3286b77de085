"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty or has an optional system turn and then a user and an
assistant turn in turn, the assistant last. ``EDITS`` lists what may be done to the rows and
what it costs. Of equally cheap edits those are taken whose initials come first in ASCII.

What counts while reading a conversation is one of four states (``START`` and the role that
came last), so every row is a table of costs from state to state. Hirschberg's scheme finds
the path: costs from the front and from the back meet in the middle, the best state to cross
there is fixed, and both halves are solved on their own, with memory for two cost vectors.

A stretch of rows sums up to one such table too. Long conversations are therefore cut into
blocks of turns: tasks sum up their blocks, the same scheme finds the states between the
blocks, and each block is then repaired on its own. No task holds a long conversation's text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blockscore.session import materialize

EDITS = {"K": ("keep", 0), "R": ("change the role", 3), "D": ("delete", 4), "I": ("insert", 3)}
UNFINISHED = 3  # for each row left in that breaks off without an end of sentence
BLOCK_TURNS = 512
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
LEGAL = {"su", "ua", "au"}


class Way(NamedTuple):
    """A way from one state to another: its cost, and its place among equally cheap ways
    from the same state (a row's edits, or a rank)."""

    cost: int
    order: str | int


Table = tuple[tuple[Way | None, ...], ...]


def _next(state: int) -> int:
    """The state after a turn is inserted."""
    return ASSISTANT if state == USER else USER


def _cheapest(ways: list[tuple[int, int, str]]) -> Table:
    best: list[list[Way | None]] = [[None] * 4 for _ in STATES]
    for start, end, edits in ways:
        way = Way(sum(UNFINISHED if e == "!" else EDITS[e][1] for e in edits), edits.rstrip("!"))
        if best[start][end] is None or way < best[start][end]:
            best[start][end] = way
    return tuple(map(tuple, best))


@cache
def row_table(initial: str, fault: str | None) -> Table:
    """The edits of one row, with turns inserted before it, by its role's initial."""
    ways = []
    for start in STATES:
        state = start
        for inserts in ("", "I", "II"):
            ways.append((start, state, inserts + "D"))
            if fault not in (BLANK, DUPLICATE):
                more = "!" if fault == TRUNCATED else ""
                into = _next(state)
                kept = initial == "ua"[into == ASSISTANT]
                ways.append((start, into, inserts + ("K" if kept else "R") + more))
                if initial == "s" and state == START:
                    ways.append((start, SYSTEM, inserts + "K" + more))
            state = _next(state)
    return _cheapest(ways)


# What is inserted behind the last row; every sound end leads to START.
END = _cheapest([(START, START, ""), (ASSISTANT, START, ""), (USER, START, "I"),
                 (SYSTEM, START, "II")])


def _forward(tables: Sequence[Table], start: int) -> list[Way | None]:
    """Cost and rank of the best way from ``start`` to each state.

    No row's edits begin another row's, so two different ways are told apart where they
    first differ, and a rank is all that has to be kept of them."""
    now: list[Way | None] = [Way(0, 0) if s == start else None for s in STATES]
    for table in tables:
        found = []
        for end in STATES:
            ways = [(w.cost + step.cost, w.order, step.order) for s, w in enumerate(now)
                    if w and (step := table[s][end])]
            if ways:
                found.append((*min(ways), end))
        now = [None] * 4
        for rank, (cost, _, _, end) in enumerate(sorted(found, key=lambda f: f[1:3])):
            now[end] = Way(cost, rank)
    return now


def _backward(tables: Sequence[Table], end: int) -> list[int | None]:
    """Least cost from each state to ``end``."""
    left: list[int | None] = [0 if s == end else None for s in STATES]
    for table in reversed(tables):
        left = [min((step.cost + left[e] for e in STATES
                     if (step := table[s][e]) and left[e] is not None), default=None)
                for s in STATES]
    return left


def crossings(tables: Sequence[Table], start: int, end: int) -> list[int]:
    """The state after each table on the best way from ``start`` to ``end``."""
    if len(tables) < 2:
        return [end] * len(tables)
    half = len(tables) // 2
    left = _backward(tables[half:], end)
    _, _, middle = min((w.cost + left[s], w.order, s)
                       for s, w in enumerate(_forward(tables[:half], start))
                       if w and left[s] is not None)
    return crossings(tables[:half], start, middle) + crossings(tables[half:], middle, end)


@lru_cache(1 << 14)
def summary(rows: tuple[tuple[str, str | None], ...]) -> Table:
    """The table of a whole stretch of rows (initial and fault)."""
    tables = [row_table(*r) for r in rows]
    return tuple(tuple(_forward(tables, s)) for s in STATES)


@lru_cache(1 << 14)
def edits(rows: tuple[tuple[str, str | None], ...], start: int, end: int) -> tuple[str, ...]:
    """The best edits of each row on the way from ``start`` to ``end``."""
    tables = [row_table(*r) for r in rows]
    states = [start, *crossings(tables, start, end)]
    return tuple(t[a][b].order for t, a, b in zip(tables, states, states[1:]))


def apply(edits: str, state: int, role: str = "", text: str = "") -> tuple[list[tuple[str, str]], int]:
    """The turns that a row's edits leave, and the state after them."""
    turns = []
    for edit in edits:
        if edit == "D":
            continue
        if edit == "K" and role[:1] == "s":
            state = SYSTEM
        else:
            state = _next(state)
        turns.append((ROLES[state] if edit in "IR" else role, "" if edit == "I" else text))
    return turns, state


# --- on Spark -------------------------------------------------------------------------------

_COUNTS = [BLANK, DUPLICATE, TRUNCATED, "illegal"]
_BLOCK = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()),
                    *((c, pa.int64()) for c in [*_COUNTS, "turns", "low", "high"]),
                    ("head", pa.string()), ("tail", pa.string()), ("ways", pa.list_(pa.int64()))])
_REPAIRED = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("edits", pa.string()),
                       ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
_DIGEST = pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("sha256", pa.string())])
_PATH = "struct<cost: bigint, seams: bigint, states: array<bigint>>"


def _fault(text: Column) -> Column:
    last = F.regexp_extract(text, r"(?s)([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED)


def _blocks(rows: DataFrame) -> DataFrame:
    """``conv_id, block, rows``: the turns of each block in order. A text comes once, in a row
    without copies just before its first turn in the conversation."""
    text = F.coalesce("text", F.lit(" "))
    rows = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                       F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))
    columns = ["conv_id", "turn", "role", "digest", "copies", "text", "fault"]
    fault = _fault(F.col("text")).alias("fault")
    first = (rows.groupBy("conv_id", "role", "digest")
             .agg(F.min(F.struct("turn")).alias("at"), F.first("text").alias("text"))
             .select("*", "at.turn", F.lit(0).cast("bigint").alias("copies"), fault))
    every = (rows.select("conv_id", "turn", "role", "digest", fault)
             .groupBy("conv_id", "turn", "role", "digest")
             .agg(F.count(F.lit(1)).alias("copies"), F.first("fault").alias("fault"))
             .withColumn("text", F.lit(None).cast("string")))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 62))
    return (every.select(columns).unionByName(first.select(columns))
            .groupBy("conv_id", block.alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct(columns[1:]))).alias("rows")))


def _turns(rows: list[dict]) -> list[tuple[int | None, str, str, str | None]]:
    """Turn, role, text and fault of each row of a block, copies one by one."""
    out, text = [], None
    for r in rows:
        if not r["copies"]:
            text = r["text"]
            continue
        again = r["fault"] if r["fault"] == BLANK else DUPLICATE
        out.append((r["turn"], r["role"], text or "", again if text is None else r["fault"]))
        out += [(r["turn"], r["role"], "", again)] * (r["copies"] - 1)
        text = None
    return out


def _codes(turns: list[tuple]) -> tuple[tuple[str, str | None], ...]:
    return tuple((role[:1], fault) for _, role, _, fault in turns)


def _illegal(initials: list[str]) -> int:
    return sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            turns = _turns(row["rows"])
            faults, initials = [t[3] for t in turns], [t[1][:1] for t in turns]
            numbers = {t[0] for t in turns} - {None}
            ways = [x for ways in summary(_codes(turns)) for w in ways for x in w or (-1, -1)]
            counts = [*map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), _illegal(initials)]
            out.append({"conv_id": row["conv_id"], "block": row["block"], **dict(zip(_COUNTS, counts)),
                        "turns": len(numbers), "low": min(numbers, default=None),
                        "high": max(numbers, default=None), "head": initials[0],
                        "tail": initials[-1], "ways": ways})
        yield pa.RecordBatch.from_pylist(out, _BLOCK)


def _table(ways: list[int]) -> Table:
    pairs = [None if cost < 0 else Way(cost, rank) for cost, rank in zip(ways[::2], ways[1::2])]
    return tuple(tuple(pairs[k:k + 4]) for k in range(0, 16, 4))


def _path(blocks: pa.Array) -> pa.Array:
    """Least cost of whole conversations, illegal neighbours between their blocks, and the
    states before, between and after the blocks."""
    out = []
    for parts in blocks.to_pylist():
        tables = [*(_table(p["ways"]) for p in parts), END]
        seams = sum(_illegal([a["tail"], b["head"]]) for a, b in zip(parts, parts[1:]))
        out.append({"cost": _forward(tables, START)[START].cost, "seams": seams,
                    "states": [START, *crossings(tables, START, START)]})
    return pa.array(out, pa.struct([("cost", pa.int64()), ("seams", pa.int64()),
                                    ("states", pa.list_(pa.int64()))]))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            turns, state, left = _turns(row["rows"]), row["start"], []
            done = edits(_codes(turns), state, row["end"])
            for (_, role, text, _), letters in zip(turns, done):
                more, state = apply(letters, state, role, text)
                left += more
            if row["last"]:
                done = *done, END[state][START].order
                left += apply(done[-1], state)[0]
            out.append({"conv_id": row["conv_id"], "block": row["block"], "edits": "".join(done),
                        "turns": [{"role": r, "text": t} for r, t in left]})
        yield pa.RecordBatch.from_pylist(out, _REPAIRED)


class Repair(NamedTuple):
    """``reports``: per conversation ``conv_id, gaps, blank, duplicate, truncated, illegal,
    cost``. ``blocks``: its repaired ``turns`` and the ``edits`` made, block by block."""

    reports: DataFrame
    blocks: DataFrame


def repair(rows: DataFrame) -> Repair:
    """Repair the conversations in ``rows`` (``conv_id, turn, role, text``).

    Rows are taken by turn, null turns first; rows with the same turn by role and a digest of
    their text. A null role or text counts as one space. ``gaps`` are the turn numbers that
    are missing between the first and the last. Other columns are ignored."""
    blocks = materialize(_blocks(rows))
    sums = blocks.mapInArrow(_sum_up, from_arrow_schema(_BLOCK))
    parts = F.array_sort(F.collect_list(F.struct("block", "head", "tail", "ways")))
    whole = materialize(
        sums.groupBy("conv_id")
        .agg(*(F.sum(c).alias(c) for c in [*_COUNTS, "turns"]), F.min("low").alias("low"),
             F.max("high").alias("high"), parts.alias("parts"))
        .withColumn("path", F.arrow_udf(_path, _PATH)("parts"))
        .withColumn("parts", F.col("parts.block")))
    reports = whole.select(
        "conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).alias("gaps"),
        BLANK, DUPLICATE, TRUNCATED, (F.col("illegal") + F.col("path.seams")).alias("illegal"),
        "path.cost")
    states = (whole.select(F.col("conv_id").alias("of"), "path.states", F.size("parts").alias("n"),
                           F.posexplode("parts").alias("k", "part"))
              .select("of", "part", F.get("states", "k").alias("start"),
                      F.get("states", F.col("k") + 1).alias("end"), (F.col("k") + 1 == F.col("n")).alias("last")))
    placed = blocks.join(states, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
    return Repair(reports, placed.select("conv_id", "block", "rows", "start", "end", "last")
                  .mapInArrow(_repaired, from_arrow_schema(_REPAIRED)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of blocks with the same conversation; only its digest is held."""
    now, audit, text, between = None, [], None, b""
    close = lambda: pa.RecordBatch.from_pylist(
        [{"conv_id": now, "audit": "".join(audit), "sha256": text.hexdigest()}], _DIGEST)
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if text is None or row["conv_id"] != now:
                if text is not None:
                    out.append(close())
                now, audit, text, between = row["conv_id"], [], hashlib.sha256(), b""
            audit.append(row["edits"])
            for turn in row["turns"]:
                text.update(between + f"{turn['role']}:{turn['text']}".encode("utf-8", "replace"))
                between = b"\n"
        yield from out
    if text is not None:
        yield close()


def audits(blocks: DataFrame) -> DataFrame:
    """``conv_id, audit, sha256`` from the ``blocks`` of a repair: all edits in order, and the
    SHA-256 of the repaired ``role:text`` lines."""
    return (blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
            .mapInArrow(_digests, from_arrow_schema(_DIGEST)))
