"""The jobs of this package: each reads its whole table and returns the result."""

from __future__ import annotations

import os
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscore.llm.benchmark_leaks import with_hits, words_hit
from blockscore.llm.bit_sliced import top_k
from blockscore.llm.kd_shards import kd_shards, spread
from blockscore.llm.language import HOST, fit_text_model, identify, visible_text
from blockscore.llm.near_duplicates import near_duplicates
from blockscore.llm.packing import pack
from blockscore.llm.quality_rules import COUNTS, fit_rules, judge
from blockscore.llm.site_quality import fit_evidence, judge_by_site
from blockscore.llm.tokens import token_digests
from blockscore.llm.warc import read_archives, write_archives
from blockscore.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def byte_vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return token_digests(_table(spark, tables_dir, "documents"), byte_vocabulary())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens packed into training sequences of 1024."""
    return pack(_table(spark, tables_dir, "documents"), byte_vocabulary())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates (similarity 0.85 or more) of every document."""
    return (near_duplicates(_table(spark, tables_dir, "documents"), percent=85)
            .select("doc_id", "n_shingles", "component_id", "kept"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    rules = fit_rules(docs, _table(spark, tables_dir, "labels"))
    return (judge(docs.select("doc_id", "text"), rules)
            .select("doc_id", *(f"rules.{c}" for c in [*COUNTS, "base_failed", "kept", "score"])))


def site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document from its text, its source and the source's
    section in its language."""
    docs = _table(spark, tables_dir, "documents")
    evidence = fit_evidence(docs, _table(spark, tables_dir, "labels"))
    return (judge_by_site(docs.select("doc_id", "text", "source", "lang"), evidence,
                          F.col("source"), F.col("lang"))
            .select("doc_id", "source", "lang", "verdict.*"))


def page_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every page from its text, its host and the first part of its path,
    by a classifier fitted on the labelled documents."""
    evidence = fit_evidence(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    text = F.pandas_udf(lambda html: pd.Series([visible_text(h) for h in html], dtype=object), "string")
    pages = _table(spark, tables_dir, "pages").select(
        "page_id", F.lower(F.regexp_extract("url", HOST, 1)).alias("host"),
        F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*/([^/?#]*)", 1).alias("path"),
        text("html").alias("text"))
    return (judge_by_site(pages, evidence, F.col("host"), F.col("path"))
            .select("page_id", "host", "path", "verdict.*"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, near in source, language and length."""
    length = F.log2(F.octet_length("text") + 1.0) / 32
    shards = kd_shards(_table(spark, tables_dir, "documents"),
                       [spread("source"), spread("lang"), length], shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back: size and digest of each payload,
    and which page holds it."""
    path = scratch_path(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
        F.col("html").cast("binary").alias("payload")), path)
    page = lambda name: F.substring_index(name, ":", -1).cast("bigint")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "complete")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, in steps
    of 1/1024 per component. Vectors with a null or non-finite component take no part."""
    finite = ~F.exists("embedding", lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    rows = (_table(spark, tables_dir, "embeddings").where(finite)
            .select(F.col("vec_id").alias("id"), steps.alias("values")))
    return (top_k(rows, rows.where("id % 100 = 0"), 10)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    model = fit_text_model(_table(spark, tables_dir, "documents"))
    return identify(_table(spark, tables_dir, "pages"), model)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = with_hits(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                      _table(spark, tables_dir, "benchmark"))
    return (found.select("doc_id", "hits", words_hit().alias("n_hit"))
            .select("doc_id", "hits.n_words", "n_hit",
                    F.size("hits.items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
