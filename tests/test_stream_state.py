"""The state of streams has few partitions, however many the session's shuffles have."""

import os

import pytest

from blockscore.sources.tables import SCHEMAS
from blockscore.streaming import service


@pytest.fixture
def many_partitions(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "100")
    yield lambda: spark.conf.get(key)
    spark.conf.set(key, before)


def _state_partitions(spark, table, stream, tmp_path):
    spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{tmp_path}/feed/empty")
    # Rows made up for the test: all fields but the receipt time are NULL.
    (spark.sql("SELECT timestamp'2015-01-01' AS received_at")
     .write.parquet(f"{tmp_path}/feed/one"))
    source = (spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
              .parquet(f"{tmp_path}/feed"))
    stream(source, f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()
    return sum(name.isdigit() for name in os.listdir(f"{tmp_path}/ck/state/0"))


def test_service_stream_has_a_state_partition_per_core(spark, many_partitions, tmp_path):
    n = _state_partitions(spark, "air_responses", service.stream_service_pm25, tmp_path)
    assert n == spark.sparkContext.defaultParallelism
    assert many_partitions() == "100"
