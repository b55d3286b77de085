"""Benchmark passages in training documents: found word for word, and cut out.

Every benchmark text is cut into windows of ten consecutive words (a shorter text is one
window). The windows' hashes go to all tasks as one set. A document's own windows are
looked up in it, and a hit counts only if the words are the same too.

Words are runs of digits, letters and whatever lies outside ASCII, with A-Z in lower
case, so punctuation, case and white space don't hide a passage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscore.llm.words import mix64, word_hashes
from blockscore.session import materialize

WINDOW = 10
# Benchmark text that goes to all tasks at once; with more, the documents are read again
# for each further part.
PART_BYTES = 16_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_PLAIN = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
HITS = "struct<n_words: bigint, spans: array<array<bigint>>, items: array<string>>"
_HITS_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))),
                        ("items", pa.list_(pa.string()))])


def plain(text: str | None) -> bytes:
    """The text's UTF-8 bytes in lower case, with a space for each byte outside a word."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)


def _windows(words: list[bytes], sizes: Iterable[int]) -> dict[int, np.ndarray]:
    """One hash for each window of each of the ``sizes``, by size."""
    hashes, out = word_hashes(words), {}
    total = np.zeros(len(words), np.uint64)
    for k in range(min(max(sizes, default=0), len(words))):
        total = total[:len(words) - k] * _STEP + hashes[k:]
        if k + 1 in sizes:
            out[k + 1] = mix64(total + np.uint64(k))
    return out


@dataclass(frozen=True)
class Passages:
    """The distinct windows of benchmark texts, in the order of their hashes.

    Window ``k`` has the words ``text[begin[k]:end[k]]`` and occurs in the items
    ``names[i]`` for ``i`` in ``items[first[k]:first[k + 1]]``."""

    sizes: list[int]
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    items: np.ndarray
    names: list[str | None]
    text: bytes
    seen: np.ndarray  # whether any hash begins with these bits

    def find(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """First word, number of words and number of the window, for each occurrence."""
        found, line = [], b""
        shift = np.uint64(65 - len(self.seen).bit_length())
        for size, hashes in _windows(words, self.sizes).items():
            for at in np.flatnonzero(self.seen[hashes >> shift]).tolist():
                k = int(np.searchsorted(self.hashes, hashes[at]))
                while k < len(self.hashes) and self.hashes[k] == hashes[at]:
                    if not line:
                        line = b" ".join(words)
                        starts = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
                    if line[starts[at]:starts[at + size] - 1] == self.text[self.begin[k]:self.end[k]]:
                        found.append((at, size, k))
                    k += 1
        return found

    def items_of(self, windows: Iterable[int]) -> set[str]:
        rows = {int(i) for k in {*windows} for i in self.items[self.first[k]:self.first[k + 1]]}
        return {name for i in rows if (name := self.names[i]) is not None}


def passages(items: Iterable[tuple[str | None, str | None]], size: int = WINDOW) -> Passages:
    """The windows of all ``items`` (name, text). Texts without words have none."""
    names, lines, rows, offset = [], [], [], 0
    for name, text in items:
        if not (words := plain(text).split()):
            continue
        held = min(size, len(words))
        starts = offset + np.cumsum([0, *(len(w) + 1 for w in words)])
        for at, value in enumerate(_windows(words, [held])[held].tolist()):
            rows.append((value, int(starts[at]), int(starts[at + held]) - 1, len(names), held))
        names.append(name)
        lines.append(b" ".join(words))
        offset = int(starts[-1])
    text = b" ".join(lines)
    rows.sort(key=lambda r: (r[0], text[r[1]:r[2]], r[3]))
    distinct, first = [], []
    for k, r in enumerate(rows):
        if not distinct or distinct[-1][0] != r[0] or \
                text[distinct[-1][1]:distinct[-1][2]] != text[r[1]:r[2]]:
            distinct.append(r)
            first.append(k)
    hashes = np.array([r[0] for r in distinct], np.uint64)
    bits = max(10, (8 * len(distinct)).bit_length())
    seen = np.zeros(1 << bits, bool)
    seen[hashes >> np.uint64(64 - bits)] = True
    return Passages(sorted({r[4] for r in rows}), hashes,
                    np.array([r[1] for r in distinct], np.int64),
                    np.array([r[2] for r in distinct], np.int64),
                    np.array([*first, len(rows)], np.int64),
                    np.array([r[3] for r in rows], np.int32), names, text, seen)


def merged(spans: Iterable[list[int]]) -> list[list[int]]:
    """Spans (first word, word after the last) in order, with overlapping ones joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def without(text: str, spans: list[list[int]]) -> str:
    """The text without the words in ``spans`` and what lies between them."""
    raw = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in re.finditer(rb"[^ ]+", plain(text))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(raw[at:words[first][0]])
        at = words[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def _benchmark_parts(benchmark: DataFrame, part_bytes: int) -> Iterable[list]:
    rows = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    for k in range(parts):
        yield rows.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == k).collect()


def _look_up(shared: Broadcast[Passages]) -> Callable[..., Column]:
    """Adds a part of the benchmark to what was found of the parts before it."""
    def look_up(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, old in zip(texts, before.to_pylist()):
            words = plain(text.as_py()).split()
            new, old = shared.value.find(words), old or {"spans": [], "items": []}
            out.append({"n_words": len(words),
                        "spans": merged([*old["spans"], *([a, a + n] for a, n, _ in new)]),
                        "items": sorted({*old["items"],
                                         *shared.value.items_of(k for _, _, k in new)})})
        return pa.array(out, _HITS_TYPE)

    return F.arrow_udf(look_up, HITS)


def with_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
              part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with a column ``hits``: ``n_words``, ``spans`` (first word and the word after
    the last, apart and in order) and ``items`` (the benchmark items found, sorted).

    A null text has no words. Repeated documents are judged alike. Items repeated under one
    id count once; one without an id marks words but isn't listed. A column of ``docs`` that
    is named ``hits`` already is replaced."""
    found = docs.withColumn("hits", F.lit(None).cast(HITS))
    for number, rows in enumerate(_benchmark_parts(benchmark, part_bytes)):
        shared = docs.sparkSession.sparkContext.broadcast(passages(rows, size))
        if number:  # one part of the benchmark in memory at a time
            found = materialize(found)
        found = found.withColumn("hits", _look_up(shared)("text", "hits"))
    return found


def words_hit(hits: str = "hits") -> Column:
    """The number of words inside benchmark passages."""
    return F.aggregate(f"{hits}.spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                    whole_documents: bool = False) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of their texts, or without the
    documents that hold any. Columns and all other text stay as they are."""
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without(t.as_py(), s.as_py()) if s.as_py() else t.as_py()
                         for t, s in zip(texts, spans)], pa.string())

    found = with_hits(docs.select(F.struct("*").alias("doc"), "text"), benchmark, size)
    clean = F.size("hits.spans") == 0
    if whole_documents:
        return found.where(clean).select("doc.*")
    text = F.arrow_udf(cut, "string")("text", "hits.spans")
    return found.withColumn("text", text).select(
        *("text" if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
