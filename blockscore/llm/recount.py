"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree. Its leaves are stretches of text that begin where
the tokenizer always splits, before white space that follows a visible character, and
every node holds the characters and tokens below it. An edit is encoded again only with
the leaves that it touches and, where it destroys such a boundary, their neighbours;
then the sums on the way to the root are updated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscore.llm.bpe import Bpe, loaded

LEAF = 256
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
TREE = "struct<chars: array<bigint>, tokens: array<bigint>>"


class CountTree:
    """A text with its tree: node ``i`` has the children ``2 i`` and ``2 i + 1``, the root is 1."""

    def __init__(self, bpe: Bpe, text: str, chars: list[int] | None = None,
                 tokens: list[int] | None = None):
        self.bpe, self.text, self.encoded = bpe, text, 0
        if chars is None or tokens is None:
            self._build()
        else:
            self.chars, self.tokens = [*map(int, chars)], [*map(int, tokens)]

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.bpe.encode(text)) // 4

    def _build(self) -> None:
        self._lay_out(self._leaves(0, len(self.text)))

    def _leaves(self, start: int, end: int) -> list[tuple[int, int]]:
        """Characters and tokens of the leaves that a stretch of the text makes."""
        starts = [start]
        while cut := _BOUNDARY.search(self.text, starts[-1] + LEAF, end):
            starts.append(cut.start())
        return [(b - a, self._count(self.text[a:b])) for a, b in zip(starts, [*starts[1:], end])]

    def _lay_out(self, leaves: list[tuple[int, int]]) -> None:
        size = 1 << (len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * 2 * size, [0] * 2 * size
        for k, (chars, tokens) in enumerate(leaves, size):
            self.chars[k], self.tokens[k] = chars, tokens
        for k in range(size - 1, 0, -1):
            self._add_up(k)

    def _add_up(self, k: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[k] = sums[2 * k] + sums[2 * k + 1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one for the end) and its start."""
        node, start = 1, 0
        at = min(at, self.chars[1] - 1)
        while node < len(self.chars) // 2:
            node *= 2
            if at >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _is_cut(self, at: int) -> bool:
        return at in (0, len(self.text)) or _BOUNDARY.match(self.text, at) is not None

    def replace(self, start: int, length: int, new: str) -> None:
        """Put ``new`` in the place of ``length`` characters from ``start`` on; both are
        brought inside the text."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        if not self.text:
            self.text = new
            return self._build()
        first, low = self._leaf(start)
        last, high = self._leaf(max(end - 1, start))
        high += self.chars[last]
        grown = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        while not self._is_cut(low):
            first, low = self._leaf(low - 1)
        while not self._is_cut(high + grown):
            last, at = self._leaf(high)
            high = at + self.chars[last]
        leaves, size = self._leaves(low, high + grown), len(self.chars) // 2
        spare = last + 1 - first - len(leaves)
        if spare < 0:  # more leaves than before: lay the tree out anew, without encoding others
            held = [*zip(self.chars, self.tokens)]
            return self._lay_out([leaf for leaf in [*held[size:first], *leaves, *held[last + 1:]]
                                  if leaf[0]])
        for k, (chars, tokens) in enumerate([*leaves, *[(0, 0)] * spare], first):
            self.chars[k], self.tokens[k] = chars, tokens
        nodes = {*range(first, last + 1)}
        while (nodes := {k // 2 for k in nodes}) != {0}:
            for k in nodes - {0}:
                self._add_up(k)


def with_trees(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with a column ``token_tree`` for ``recount``; a null text is empty."""
    @F.pandas_udf(TREE)
    def tree(texts: pd.Series) -> pd.DataFrame:
        bpe = loaded(vocabulary)
        trees = [CountTree(bpe, t or "") for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn("token_tree", tree("text"))


def _recounted(vocabulary: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    bpe = loaded(vocabulary)
    for batch in batches:
        rows = []
        for doc_id, text, kept, edits in batch.itertuples(index=False):
            tree = CountTree(bpe, text or "", kept["chars"], kept["tokens"])
            before = tree.tokens[1]
            for e in edits if edits is not None else []:
                tree.replace(e["start"] or 0, e["length"] or 0, e["replacement"] or "")
            rows.append((doc_id, tree.text, {"chars": tree.chars, "tokens": tree.tokens},
                         before, tree.tokens[1], tree.encoded))
        yield pd.DataFrame(rows, columns=["doc_id", "text", "token_tree", "tokens_before",
                                          "n_tokens", "encoded_chars"])


def recount(docs: DataFrame, edits: DataFrame, vocabulary: str) -> DataFrame:
    """The documents after their edits: ``doc_id, text, token_tree, tokens_before, n_tokens,
    encoded_chars`` (how much text was encoded again).

    ``docs``: ``doc_id, text, token_tree``. ``edits``: ``doc_id, step, start, length,
    replacement``, applied by ``step``, each to the text that the one before left. Edits of the
    same step go by start, length and replacement; rows with the same id all get its edits, and
    other columns are ignored. A null position or length is 0 and a null replacement empty. Edits without a document are
    ignored; documents without edits or without an id stay as they are."""
    own = (edits.where("doc_id is not null").groupBy(F.col("doc_id").alias("_edited"))
           .agg(F.array_sort(F.collect_list(F.struct("step", "start", "length", "replacement")))
                .alias("edits")))
    return (docs.select("doc_id", "text", "token_tree").join(own, F.col("doc_id") == F.col("_edited"), "left")
            .select(F.col("doc_id").cast("string"), "text", "token_tree", "edits")
            .mapInPandas(partial(_recounted, vocabulary),
                         f"doc_id string, text string, token_tree {TREE}, tokens_before bigint, "
                         "n_tokens bigint, encoded_chars bigint")
            .withColumn("doc_id", F.col("doc_id").cast("bigint")))
