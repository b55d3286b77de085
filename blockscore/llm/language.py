"""Language of web pages by Bayesian fusion of all evidence.

The text's likelihoods come from letter trigrams. The page's markup may declare a
language, and how far to trust that is counted over all pages. The prior is what the
page's host publishes, shrunk towards its address suffix and that towards all pages, by
grouped sums of the text evidence in which the page itself is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscore.session import materialize

BUCKETS = 1 << 16
# Languages that the text model tells apart, by number of documents. It travels with each task.
LANGUAGES = 200
# Neighbouring trigrams repeat each other's evidence, so each counts for less than one.
TEMPER = 0.05
# Pages that a level's parent counts for, and the pages each declaration starts from.
SHRINK = 20.0
# What is opened and never closed runs to the end of the page, so each character is read once.
_HIDDEN = re.compile(r"<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)"
                     r"|<[^>]*(?:>|\Z)|&#?\w+;", re.S | re.I)
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_DECLARED = r"""(?is)\A(?>.*?<html\b)[^>]*?\slang\s*=\s*["']?([a-z]+)"""


def visible_text(html: str | None) -> str:
    """A page's text without markup, scripts and what surrounds the content."""
    return _HIDDEN.sub(" ", html or "")


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of the text's letter trigrams; all that is no letter is one blank."""
    letters = re.sub(r"[\W\d_]+", " ", f" {text or ''} ").lower().encode("utf-8", "replace")
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return b[:0]
    return (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77)
            + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)


@dataclass(frozen=True)
class TextModel:
    """``weights``: log likelihood of each trigram bucket per language."""

    languages: list[str]
    weights: np.ndarray

    def evidence(self, text: str | None) -> np.ndarray:
        return TEMPER * self.weights[:, trigrams(text)].sum(axis=1, dtype=float)


def fit_text_model(docs: DataFrame, languages: int = LANGUAGES) -> TextModel:
    """Fit on all documents in the ``languages`` commonest languages; rarer values of ``lang``
    are taken for errors."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = np.concatenate([*map(trigrams, texts)])
                sums[lang] = sums.get(lang, 0) + np.bincount(found, minlength=BUCKETS)
        for lang, n in sums.items():
            used = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": n[used]})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                yield pd.DataFrame([(lang, rows["bucket"].to_numpy("i4").tobytes(),
                                     rows["n"].to_numpy("i8").tobytes())],
                                   columns=["lang", "buckets", "n"])

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    rows = (known.join(F.broadcast(common.select("lang")), "lang")
            .mapInPandas(counted, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .mapInPandas(packed, "lang string, buckets binary, n binary").collect())
    names = sorted({r.lang for r in rows})
    place = {lang: k for k, lang in enumerate(names)}
    counts = np.full((len(names), BUCKETS), 0.5)
    for r in rows:
        counts[place[r.lang], np.frombuffer(r.buckets, "i4")] += np.frombuffer(r.n, "i8")
    return TextModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype("f4"))


def _normal(logs: Column) -> Column:
    """Probabilities from log weights."""
    top = F.array_max(logs)
    powers = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify(pages: DataFrame, model: TextModel) -> DataFrame:
    """``page_id, host, declared, text_lang, lang, probability`` for each row of ``pages``
    (``page_id, url, html``).

    Without text, declaration or host, the evidence that is there decides; without any,
    the commonest language does. Without languages in the model the result's are null."""
    size = len(model.languages)
    names = F.array(*map(F.lit, model.languages)) if size else F.array().cast("array<string>")

    @F.pandas_udf("array<double>")
    def evidence(html: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(visible_text(h)) for h in html], dtype=object)

    found = lambda text, pattern: F.nullif(F.lower(F.regexp_extract(text, pattern, 1)), F.lit(""))
    host = found("url", HOST)
    declared = found("html", _DECLARED)
    rows = materialize(
        pages.select("page_id", host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"),
                     declared.alias("declared"), evidence("html").alias("text"))
        .withColumn("p", _normal(F.col("text"))))
    if not size:
        return rows.select("page_id", "host", "declared", *(
            F.lit(None).cast(t).alias(c) for c, t in
            (("text_lang", "string"), ("lang", "string"), ("probability", "double"))))

    sums = F.array(*(F.sum(F.col("p")[k]) for k in range(size)))
    best = lambda p: F.element_at(names, F.array_position(p, F.array_max(p)).cast("int"))
    overall = rows.agg(sums).first()[0]
    total = sum(x or 0.0 for x in overall)
    base = F.array(*(F.lit(((x or 0.0) + 1) / (total + size)) for x in overall))

    by_suffix = rows.groupBy("suffix").agg(sums.alias("suffix_sums"))
    by_host = rows.groupBy("suffix", "host").agg(sums.alias("host_sums"))
    sites = (by_host.alias("h").join(by_suffix.alias("s"),
                                     F.col("h.suffix").eqNullSafe(F.col("s.suffix")))
             .select(F.col("host").alias("_host"), "host_sums", "suffix_sums"))
    said = (rows.where("declared is not null").groupBy("declared").agg(sums.alias("declared_sums"))
            .withColumnRenamed("declared", "_declared"))

    def shrunk(sums: str, parent: Column) -> Column:
        rest = F.zip_with(sums, "p", lambda s, p: F.greatest(s - p, F.lit(0.0)))
        weight = F.aggregate(rest, F.lit(SHRINK), lambda a, b: a + b)
        return F.zip_with(rest, parent, lambda s, q: (s + SHRINK * q) / weight)

    # How much likelier a declaration is under each language than by chance.
    trust = F.when(F.isnull("declared_sums"), F.transform(base, lambda _: F.lit(0.0))).otherwise(
        F.zip_with(shrunk("declared_sums", base), base, lambda s, q: F.log(s / q)))
    prior = F.transform(F.when(F.isnull("host"), base).otherwise(F.col("host_prior")), lambda q: F.log(q))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    return (rows.join(sites, F.col("host").eqNullSafe(F.col("_host")), "left")
            .join(said, F.col("declared") == F.col("_declared"), "left")
            .withColumn("suffix_prior", shrunk("suffix_sums", base))
            .withColumn("host_prior", shrunk("host_sums", F.col("suffix_prior")))
            .withColumn("all", _normal(add(add(F.col("text"), trust), prior)))
            .select("page_id", "host", "declared", best(F.col("p")).alias("text_lang"),
                    best(F.col("all")).alias("lang"), F.array_max("all").alias("probability")))
