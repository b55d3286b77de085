"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept. Models are fitted on the
labelled documents of the whole table, since a later stage no longer sees bad ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscore.llm.jobs import byte_vocabulary
from blockscore.llm.near_duplicates import drop_near_duplicates
from blockscore.llm.packing import pack
from blockscore.llm.quality_rules import fit_rules, judge
from blockscore.llm.site_quality import fit_evidence, judge_by_site
from blockscore.session import scratch_path


def _labelled(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.parquet(f"{tables_dir}/documents.parquet"),
            spark.read.parquet(f"{tables_dir}/labels.parquet"))


def classify_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the site-aware quality classifier keeps."""
    whole = docs.select(F.struct("*").alias("doc"), "text", "source", "lang")
    evidence = fit_evidence(*_labelled(spark, tables_dir))
    return (judge_by_site(whole, evidence, F.col("source"), F.col("lang"))
            .where("verdict.kept").select("doc.*"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return (judge(whole, fit_rules(*_labelled(spark, tables_dir)))
            .where("rules.kept").select("doc.*"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(docs, byte_vocabulary())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; each result is written to the
    shared folder and read again by the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{k}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
