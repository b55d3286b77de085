"""Scores that are updated by deliveries against scores made from all rows at once."""

import pytest
from pyspark.sql import functions as F

from blockscore.operators import scoring
from blockscore.operators import value as V
from blockscore.plans import jobs
from blockscore.plans.refresh import ScoreStore
from blockscore.session import scratch_path
from blockscore.sources.tables import Tables
from tests.conftest import data_dir
from tests.helpers import normalized


def test_deliveries_add_up_to_the_scores_of_all_rows(spark, monkeypatch):
    d = data_dir("odd")
    tables = Tables(spark, d)
    store = ScoreStore(spark, scratch_path(spark, "test-scores")).create(tables)
    assert store.scores().count() == 0
    part = lambda table, k: table.where(F.pmod(F.xxhash64("received_at"), F.lit(3)) == k)
    for k in (2, 0):
        assert store.apply(f"part {k}", part(tables.complaints, k), part(tables.valuations, k))
    before = normalized(store.scores().collect())
    assert not store.apply("part 2", tables.complaints, tables.valuations)
    assert normalized(store.scores().collect()) == before

    # A run that stops half way, made up by an error in the step before the record.
    last = part(tables.complaints, 1), part(tables.valuations, 1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        def stop(*_):
            raise RuntimeError("stopped")
        patch.setattr(scoring, "score_blocks", stop)
        store.apply("part 1", *last)
    assert normalized(store.scores().collect()) == before
    assert store.apply("part 1", *last)
    assert normalized(store.scores().collect()) == normalized(jobs.score_blocks(spark, d).collect())
    old = {r[0]: (r[1], r[4]) for r in before}
    rows = normalized(store.changes().collect())
    assert rows and all((r[5], r[6]) == old.get(r[0], (None, None)) for r in rows)


def test_a_lot_without_area_leaves_the_valuations_areas(spark):
    values = spark.createDataFrame([("1000010001", 8.0, 4.0)], "bble string, value double, varea double")
    lots = spark.createDataFrame([("1000010001", None)], "bbl string, area bigint")
    assert [r.value for r in V.value_per_area(values, lots).collect()] == [2.0]
