"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it is
in the dataset as it was.

Rows become leaves. The leaves of each part of the dataset, and then the parts' own roots,
are hashed in runs of three, level by level, until one digest is left. The built levels are
stored as node rows. A node row links to its ancestor up to ``SPAN`` levels above and holds
the siblings met on the way, so a climb takes few steps.

A recursive query climbs from every leaf to the root. At each node it appends the siblings
to the leaf's proof and folds the digest that is claimed for the row into the next one. The
claim holds if what arrives is the root.

Digests are lower-case hex text when they are hashed, and binary where they are stored.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscore.operators.ranking import number_rows
from blockscore.session import materialize

ARITY = 3
SPAN = 5
_RUN = ARITY ** SPAN
_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT row, digest AS leaf, CAST(NULL AS BINARY) AS subroot, up,
         {fold_claim} AS folded, {all_of_leaf} AS proof
  FROM {{leaves}} l
  UNION ALL
  SELECT c.row, c.leaf, coalesce(c.subroot, n.subroot), n.up,
         {fold_on} AS folded, concat(c.proof, {all_of_node})
  FROM climb c JOIN {{nodes}} n ON c.up = n.node
)
SELECT row, leaf, subroot, folded, unhex(sha2(lower(hex(proof)), 256)) AS proof
FROM climb WHERE up.tree = 0 AND up.height = {top}
"""
_FOLD = ("aggregate({}.siblings, {}, (h, s) -> "
         "unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256)))")
_ALL = "aggregate({}.siblings, X'', (all, s) -> concat(all, s.before, s.after))"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values one after another, each as its length in UTF-8 bytes, a colon
    and itself, or as a dash if it is null."""
    def field(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                          F.lit("-"))
    return F.sha2(F.concat(*(field((F.col(c) if isinstance(c, str) else c).cast("string"))
                             for c in columns)), 256)


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.unhex(F.lit("")), lambda all, d: F.concat(all, d))


def _text(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def _next_level(digests: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda k: F.unhex(F.sha2(
        _text(_joined(F.slice(digests, ARITY * k + 1, ARITY))), 256)))


def _siblings(levels: Column, place: Column) -> Column:
    """For each level but the last, the other digests of the run that leads to ``place``."""
    widths = F.array(*(F.lit(ARITY ** k) for k in range(SPAN)))

    def at(width: Column, k: Column) -> Column:
        here = F.floor(place / width).cast("int")
        inside, level = F.pmod(here, F.lit(ARITY)), F.get(levels, k)
        return F.struct(
            _joined(F.slice(level, here - inside + 1, inside)).alias("before"),
            _joined(F.slice(level, here + 2, ARITY - 1 - inside)).alias("after"))
    return F.transform(F.slice(widths, 1, F.size(levels) - 1), at)


def _linked(nodes: DataFrame) -> DataFrame:
    """Node rows with ``siblings``, the node ``up`` that they lead to, and its digest
    ``top`` on the first of the rows that share it.

    ``nodes``: ``tree, height, place`` (from 0), ``total`` (nodes of this height in the
    tree), ``digest``, ``held`` (whatever goes along)."""
    heights = sum((F.when(F.col("total") > ARITY ** k, 1).otherwise(0) for k in range(SPAN)),
                  F.lit(0))
    levels = F.aggregate(
        F.sequence(F.lit(1), F.lit(SPAN)), F.array(F.col("run.digest")),
        lambda built, k: F.when(k <= heights, F.concat(
            built, F.array(_next_level(F.element_at(built, -1))))).otherwise(built))
    runs = (nodes.groupBy("tree", "height", "total",
                          F.floor(F.col("place") / _RUN).alias("next"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "held"))).alias("run"))
            .withColumn("levels", levels))
    up = F.struct("tree", (F.col("height") + 1).alias("height"), F.col("next").alias("place"))
    return (runs.select("*", F.posexplode("run").alias("at", "row"))
            .select("row.held", "row.digest", up.alias("up"), "total",
                    _siblings(F.col("levels"), F.col("at")).alias("siblings"),
                    F.when(F.col("at") == 0, F.element_at("levels", -1)[0]).alias("top")))


def _above(linked: DataFrame) -> DataFrame:
    """The nodes that the rows of ``_linked`` lead to."""
    return linked.where("top is not null").select(
        "up.*", F.ceil(F.col("total") / _RUN).alias("total"), F.col("top").alias("digest"),
        F.col("up").alias("held"))


def _built(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The node rows of whole trees, from the leaves upwards, and the trees' roots."""
    levels, roots = [], []
    while not levels or not nodes.isEmpty():
        levels.append(materialize(_linked(nodes)))
        above = _above(levels[-1])
        roots.append(above.where("total = 1"))
        nodes = above.where("total > 1")
    return levels, reduce(DataFrame.unionByName, roots)


@contextmanager
def _unlimited_recursion(spark: SparkSession):
    """Spark stops recursive queries at a number of rows; a climb has some per leaf."""
    before = spark.conf.get(_LIMIT)
    spark.conf.set(_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(_LIMIT, before)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``place`` in their part and the part's ``total``; a part is named by
    the number of its first leaf, so its name also gives its order."""
    rows = number_rows(leaves, [F.asc_nulls_first("part"), F.asc_nulls_first("row"), "leaf"],
                       "number")
    parts = (rows.groupBy("part").agg(F.min("number").alias("tree"),
                                      F.count(F.lit(1)).alias("total"))
             .withColumnRenamed("part", "of"))
    return (rows.join(parts, F.col("part").eqNullSafe(F.col("of")))
            .select("tree", F.lit(0).alias("height"), (F.col("number") - F.col("tree")).alias("place"),
                    "total", F.col("leaf").alias("digest"), F.struct("row", "claim").alias("held")))


def proofs(rows: DataFrame) -> DataFrame:
    """The proof of every row, and whether the digest claimed for it leads to the root.

    ``rows``: ``row`` (its id, which gives the order), ``part``, ``leaf`` (the digest it went
    into the manifest with) and ``claim`` (its digest now); see ``row_digest``. Null ids and
    parts come first. Rows with equal ids are ordered by leaf; copies have proofs of their own.

    Returns ``row, leaf, subroot`` (of its part), ``root, proof`` (SHA-256 of all siblings on
    the way up), ``folded`` and ``verified``; nothing for an empty table."""
    spark = rows.sparkSession
    (leaves, *inner), subroots = _built(_numbered(materialize(
        rows.select("row", "part", F.unhex("leaf").alias("leaf"), F.unhex("claim").alias("claim")))))
    # The parts' roots are the leaves of one last tree.
    parts = number_rows(subroots, ["tree"], "number")
    top, roots = _built(parts.select(
        F.lit(0).cast("bigint").alias("tree"), F.lit(0).alias("height"),
        (F.col("number") - 1).alias("place"), F.lit(parts.count()).alias("total"), "digest", "held"))
    root = roots.first()
    if root is None:
        return spark.createDataFrame([], rows.select("row", "leaf").schema.add("subroot", "string")
                                     .add("root", "string").add("proof", "string")
                                     .add("folded", "string").add("verified", "boolean"))
    none = F.lit(None).cast("binary")
    nodes = reduce(DataFrame.unionByName, [
        top[0].withColumn("subroot", F.col("digest")),
        *(level.withColumn("subroot", none) for level in [*inner, *top[1:]])])
    query = CLIMB.format(fold_claim=_FOLD.format("l", "claim"),
                         fold_on=_FOLD.format("n", "c.folded"), top=root["height"],
                         all_of_leaf=_ALL.format("l"), all_of_node=_ALL.format("n"))
    with _unlimited_recursion(spark):
        climbed = materialize(spark.sql(
            query, leaves=leaves.select("held.*", "digest", "up", "siblings"),
            nodes=nodes.select(F.col("held").alias("node"), "up", "siblings", "subroot")))
    top_digest = root["digest"].hex()
    return climbed.select("row", _text("leaf").alias("leaf"), _text("subroot").alias("subroot"),
                          F.lit(top_digest).alias("root"), _text("proof").alias("proof"),
                          _text("folded").alias("folded"),
                          (_text("folded") == top_digest).alias("verified"))
