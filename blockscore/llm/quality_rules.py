"""Quality rules over document statistics, weighed by gradient-boosted trees.

Two fixed rules come first: too few words, or too large a share of words in
repeated three-word windows. The trees judge the rest. They are fitted on labelled
documents and bound to be monotonic where more can only be worse: symbols, shouting,
repeated lines and repeated words never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscore.llm.trees import Trees, fit_trees
from blockscore.llm.words import window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_lines", "n_capitals", "n_exclamations", "n_stops"]
# By feature: 1 or -1 if more of it may only raise or lower the score.
FEATURES = {"chars_per_word": 0, "symbols_per_word": -1, "repeated_line_share": -1,
            "repeated_word_share": -1, "capitals_per_word": -1,
            "exclamations_per_word": -1, "words_per_stop": 0}


def statistics(text: str | None) -> list[int]:
    """``COUNTS`` and ``MORE`` of a whole text; all 0 for null or blank."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    hashes = word_hashes(words)
    windows = window_hashes(hashes, 3)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[starts + k] = True
    lines = [line for line in raw.split(b"\n") if line.strip()]
    joined = b"".join(words)
    less = lambda drop: len(joined) - len(joined.translate(None, drop))
    return [len(words), len(joined.decode("utf-8", "surrogatepass")), less(SYMBOLS),
            len(lines) - len(set(lines)), int(repeated.sum()), len(lines),
            less(CAPITALS), joined.count(b"!"), less(b".?!")]


def features(counts: np.ndarray) -> np.ndarray:
    """``FEATURES`` by row from ``COUNTS`` and ``MORE``."""
    (words, chars, symbols, dup_lines, repeated, lines, capitals, exclamations,
     stops) = counts.astype(float).reshape(-1, len(COUNTS + MORE)).T
    some = np.maximum(words, 1)
    return np.stack([chars / some, symbols / some, dup_lines / np.maximum(lines, 1),
                     repeated / some, capitals / some, exclamations / some,
                     words / np.maximum(stops, 1)], axis=1)


def _failed(counts: np.ndarray) -> np.ndarray:
    words, repeated = counts[:, 0], counts[:, 4]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def count_all(texts) -> np.ndarray:
    return np.array([statistics(t) for t in texts], np.int64).reshape(-1, len(COUNTS + MORE))


def known_sample(labels: DataFrame, quality: Column, sample: int) -> DataFrame:
    """``doc_id, good`` of at most ``sample`` labelled documents, chosen by a hash of
    their id; rows with a null are left out."""
    return (labels.select("doc_id", quality.cast("int").alias("good")).dropna()
            .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Trees fitted on at most ``sample`` documents with a label (``doc_id``, ``quality``:
    1 good, 0 bad)."""
    known = known_sample(labels, F.col("quality"), sample)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.column_stack([batch["good"], count_all(batch["text"])])
            yield pd.DataFrame({"row": [*rows]})

    found = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
             .select("good", "text").mapInPandas(counted, "row array<bigint>").collect())
    rows = np.array([r.row for r in found], np.int64).reshape(-1, 1 + len(COUNTS + MORE))
    rows = rows[np.lexsort(rows.T)]  # the same model whatever order the rows came in
    return fit_trees(features(rows[:, 1:]), rows[:, 0].astype(float), [*FEATURES.values()])


def judge(docs: DataFrame, trees: Trees, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``rules``: ``COUNTS``, ``base_failed``, ``score`` (log odds of
    good quality) and ``kept``. Null and blank texts have no words and so fail.
    A column of ``docs`` that is named ``rules`` already is replaced."""
    fields = ", ".join(f"{c}: bigint" for c in COUNTS)

    @F.pandas_udf(f"struct<{fields}, base_failed: boolean, score: double, kept: boolean>")
    def rules(texts: pd.Series) -> pd.DataFrame:
        counts = count_all(texts)
        failed, score = _failed(counts), trees.margin(features(counts))
        return pd.DataFrame(counts[:, :len(COUNTS)], columns=COUNTS).assign(
            base_failed=failed, score=score, kept=~failed & (score >= 0))

    # A filter on the verdict would have a deterministic function count everything twice.
    return docs.withColumn("rules", rules.asNondeterministic()(text_col))
