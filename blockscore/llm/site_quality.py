"""Document quality from a classifier and from what its site usually publishes.

The classifier weighs document statistics and telling words and word beginnings. Its evidence on all
documents is added up by site and by section of a site, and each rate is shrunk
towards the level above by empirical Bayes: the less a site has published and the
less sites differ, the closer it stays to the global rate. A document's verdict
joins its own evidence with the rate of its section, itself left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscore.llm.quality_rules import FEATURES, SAMPLE, count_all, features, known_sample
from blockscore.llm.trees import Trees, fit_trees
from blockscore.session import materialize

TELLING = 4096
# A telling word is this much likelier (log odds) in one class, beyond this likelihood
# ratio (G test); copies of one document alone hardly reach both.
LIKELIER = 4.0
SIGNIFICANT = 20.0
BEGINNINGS = (4, 5)
# Documents whose words are counted together, which bounds what a worker holds.
SLICE = 250
_DROPPED = bytes(b for b in range(33, 127) if not chr(b).isalnum())


@dataclass(frozen=True)
class Evidence:
    """Log likelihood ratios of telling words, and trees over statistics and words."""

    words: dict[bytes, float]
    trees: Trees

    def inputs(self, texts) -> np.ndarray:
        found = [sum(self.words[w] for w in self.words.keys() & distinct_words(t)) for t in texts]
        return np.column_stack([features(count_all(texts)), found])

    def margin(self, texts) -> np.ndarray:
        return self.trees.margin(self.inputs(texts))


def distinct_words(text: str | None) -> set[bytes]:
    """Distinct words with A-Z in lower case and without ASCII punctuation, and the first
    bytes of longer ones, marked by a dash."""
    words = set((text or "").encode("utf-8", "surrogatepass").lower()
                .translate(None, _DROPPED).split())
    return words.union(*({w[:k] + b"-" for w in words if len(w) > k} for k in BEGINNINGS))


def _telling_words(known: DataFrame, most: int) -> dict[bytes, float]:
    """At most ``most`` words that tell good from bad documents, by significance."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                some = batch[at:at + SLICE]
                by_class = Counter(), Counter()
                for good, text in zip(some["good"], some["text"]):
                    by_class[good].update(distinct_words(text))
                for good, found in enumerate(by_class):
                    yield pd.DataFrame({"good": good, "word": [*found], "n": [*found.values()]})

    totals = dict(map(tuple, known.groupBy("good").count().collect()))
    good, bad = totals.get(1, 0), totals.get(0, 0)
    odds = lambda n, of: F.log((F.col(n) + 0.5) / (of - F.col(n) + 0.5))
    expected = lambda of: (F.col("g") + F.col("b")) * (of / max(good + bad, 1))
    part = lambda n, of: F.when(F.col(n) > 0, 2 * F.col(n) * F.log(F.col(n) / expected(of))) \
        .otherwise(0.0)
    number = lambda good: F.sum(F.when(F.col("good") == good, F.col("n")).otherwise(0))
    weighed = (known.mapInPandas(counted, "good int, word binary, n bigint").groupBy("word")
               .agg(number(1).alias("g"), number(0).alias("b"))
               .withColumn("weight", odds("g", good) - odds("b", bad))
               .withColumn("z", part("g", good) + part("b", bad))
               .where(F.abs("weight") >= LIKELIER))
    best = weighed.where(F.col("z") >= SIGNIFICANT).orderBy(F.desc("z"), "word").limit(most)
    return {bytes(r.word): r.weight for r in best.collect()}


def fit_evidence(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                 words: int = TELLING) -> Evidence:
    """Fit on at most ``sample`` labelled documents, with the ``words`` most telling words.
    Good ones have ``quality`` 1 and are not ``toxic``."""
    fine = (F.col("quality") == 1) & (F.col("toxic") == 0)
    known = materialize(docs.select("doc_id", "text")
                        .join(F.broadcast(known_sample(labels, fine, sample)), "doc_id")
                        .select("good", "text"))
    telling = _telling_words(known, words)
    blank = Evidence(telling, Trees(*np.zeros((3, 0, 1)), 0.0))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": [*np.column_stack([batch["good"],
                                                          blank.inputs(batch["text"])])]})

    rows = np.array([r.row for r in known.mapInPandas(measured, "row array<double>").collect()])
    rows = rows.reshape(-1, len(FEATURES) + 2)
    rows = rows[np.lexsort(rows.T)]  # the same model whatever order the rows came in
    return Evidence(telling, fit_trees(rows[:, 1:], rows[:, 0], [*FEATURES.values(), 1]))


def _strength(level: DataFrame, rate: float) -> float:
    """How many documents a group's parent counts for: the beta prior's weight by the
    method of moments, from ``n`` and ``good`` (expected good ones) per group."""
    n, good = F.col("n"), F.col("good")
    row = level.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("total"),
                    F.sum(n * n).alias("squares"),
                    F.sum(n * (good / n - rate) ** 2).alias("between")).first()
    spread = rate * (1 - rate)
    if not row.groups or row.groups < 2 or not spread:
        return 1e6
    free = row.total - row.squares / row.total
    variance = max((row.between - (row.groups - 1) * spread) / free, 0.0)
    return float(np.clip(spread / variance - 1, 1, 1e6)) if variance else 1e6


def judge_by_site(docs: DataFrame, evidence: Evidence, site: Column, section: Column) -> DataFrame:
    """``docs`` with a column ``verdict``: ``evidence`` and ``posterior`` (log odds of being
    good), ``site_rate``, ``section_rate`` and ``kept``.

    Documents without a site or section share one. Null texts are judged like blank
    ones. A column of ``docs`` that is named ``verdict`` already is replaced."""
    # A filter on the verdict would have a deterministic function weigh each text twice.
    margin = F.pandas_udf(lambda texts: pd.Series(evidence.margin(texts)),
                          "double").asNondeterministic()
    of = F.struct(site.cast("string").alias("site"), section.cast("string").alias("section"))
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    judged = docs.select(of.alias("of"), margin("text").alias("evidence"))
    sections = materialize(judged.groupBy("of.site", "of.section")
                           .agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("good")))
    total = sections.agg(F.sum("n"), F.sum("good")).first()
    rate = (total[1] + 1) / (total[0] + 2) if total[0] else 0.5
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    by_site, by_section = _strength(sites, rate), _strength(sections, rate)
    table = (sections.join(sites.select(F.col("site").alias("_site"), F.col("n").alias("site_n"),
                                        F.col("good").alias("site_good")),
                           F.col("site").eqNullSafe(F.col("_site")))
             .select(F.struct("site", "section").alias("_of"), "n", "good", "site_n", "site_good"))

    shrunk = lambda good, n, parent, weight: (
        (F.greatest(F.col(good) - F.col("_p"), F.lit(0.0)) + weight * parent)
        / (F.col(n) - 1 + weight))
    site_rate = shrunk("_s.site_good", "_s.site_n", F.lit(rate), by_site)
    section_rate = shrunk("_s.good", "_s.n", F.col("_site_rate"), by_section)
    log_odds = lambda p: F.log(p / (1 - p))
    posterior = F.col("_e") + log_odds(F.col("_section_rate")) - float(np.log(rate / (1 - rate)))
    names = [c for c in docs.columns if c != "verdict"]
    return (docs.select(F.struct(*names).alias("_doc"), of.alias("_key"),
                        margin("text").alias("_e"))
            .join(table.select("_of", F.struct("n", "good", "site_n", "site_good").alias("_s")),
                  F.col("_key").eqNullSafe(F.col("_of")))
            .withColumn("_p", 1 / (1 + F.exp(-F.col("_e"))))
            .withColumn("_site_rate", site_rate).withColumn("_section_rate", section_rate)
            .select("_doc.*", F.struct(
                F.col("_e").alias("evidence"), posterior.alias("posterior"),
                F.col("_site_rate").alias("site_rate"),
                F.col("_section_rate").alias("section_rate"),
                (posterior >= 0).alias("kept")).alias("verdict")))
