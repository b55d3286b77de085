"""Grid joins give the same rows whether Spark broadcasts a side or shuffles both, and
results do not depend on how the input is partitioned."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from blockscore.operators import clean as C
from blockscore.operators import crime as K
from blockscore.operators import spatial as S
from blockscore.plans import jobs
from tests.conftest import data_dir
from tests.helpers import normalized


@contextmanager
def broadcast_up_to(spark, size):
    """Let Spark broadcast sides of at most ``size`` bytes; -1 for none."""
    names = [f"spark.sql.{n}autoBroadcastJoinThreshold" for n in ("", "adaptive.")]
    before = [spark.conf.get(n, None) for n in names]
    try:
        for n in names:
            spark.conf.set(n, size)
        yield
    finally:
        for n, value in zip(names, before):
            spark.conf.unset(n) if value is None else spark.conf.set(n, value)


@pytest.fixture(scope="module")
def inputs(spark):
    d = data_dir("odd")
    blocks = jobs.merge_blocks(spark, d).cache()
    incidents = C.incidents_from_raw(spark.read.parquet(f"{d}/complaints.parquet")).cache()
    ents = jobs.clean_entrances(spark, d).cache()
    return blocks, incidents, ents


def test_radius_counts_agree(spark, inputs):
    blocks, incidents, _ = inputs
    with broadcast_up_to(spark, 1 << 30):
        want = normalized(K.count_within_km(incidents, blocks, 1.0).collect())
    with broadcast_up_to(spark, -1):
        assert normalized(K.count_within_km(incidents, blocks, 1.0).collect()) == want


def test_nearest_joins_and_cell_sizes_agree(spark, inputs):
    blocks, _, ents = inputs
    nearest = lambda **sizes: normalized(
        S.nearest(blocks, ents, "block", target_cols=("entrance_id",), **sizes).collect())
    want = nearest()
    assert nearest(per_cell=1) == nearest(per_cell=10**6) == want
    with broadcast_up_to(spark, -1):
        assert nearest() == want


def test_results_do_not_depend_on_partitioning(inputs):
    blocks, incidents, _ = inputs
    want = normalized(K.crime_by_block_year(incidents, blocks).collect())
    for n in (1, 7, 31):
        shuffled = incidents.repartition(n, F.rand(n))
        assert normalized(K.crime_by_block_year(shuffled, blocks.repartition(n)).collect()) == want


def test_score_curves_are_monotone(spark):
    from blockscore.functions.curves import decay, sigmoid
    df = spark.range(0, 50).select((F.col("id") / 10.0).alias("x"))
    rows = df.select("x", decay(F.col("x"), F.lit(1.0)).alias("d"),
                     sigmoid(F.col("x"), F.lit(1.0)).alias("s")).orderBy("x").collect()
    assert all(a["d"] > b["d"] for a, b in zip(rows, rows[1:]))
    assert all(a["s"] < b["s"] for a, b in zip(rows, rows[1:]))


def test_numbering_has_no_single_partition_window_over_rows(spark):
    from blockscore.operators.ranking import number_rows
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("k"), "id")
    out = number_rows(df, ["k", "id"], "n")
    assert sorted(r["n"] for r in out.collect()) == list(range(1, 1001))
    ordered = [r["k"] for r in out.orderBy("n").collect()]
    assert ordered == sorted(ordered)
