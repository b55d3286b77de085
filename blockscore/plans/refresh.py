"""Block scores that are kept up to date delivery by delivery.

A store keeps what adds up: crime totals per block and year, and sums of land value and area
per block. A delivery of complaints and valuations is summed up on its own and added, so
nothing that came before is read again. All scores are then made anew, since each compares a
block with the mean of all.

Every delivery makes a new version beside the old ones. A version counts once the record of
applied deliveries, which is written last, is complete. A run that stops half way therefore
leaves the old scores in place, and a delivery that was applied before changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscore.operators import air as A
from blockscore.operators import clean as C
from blockscore.operators import crime as K
from blockscore.operators import lots as L
from blockscore.operators import scoring as Sc
from blockscore.operators import spatial as S
from blockscore.operators import value as V
from blockscore.plans.pipeline import output_complete
from blockscore.sources.current_table import jvm_path
from blockscore.sources.tables import Tables

RECORD = "applied"
SCORES = ["crime_score", "metro_score", "air_score", "value_score"]


class ScoreStore:
    """Scores under ``path``, for blocks, entrances and air readings that stay the same.

    ``create`` makes the store, ``apply`` adds a delivery, and ``scores`` and ``changes`` read
    the newest complete version. One process at a time may apply deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def versions(self) -> list[str]:
        """Names of the complete versions, oldest first."""
        root = jvm_path(self.spark, self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(n for n in names if n.startswith("version-")
                      and output_complete(self.spark, f"{self.path}/{n}/{RECORD}"))

    def create(self, tables: Tables, radius: float = K.DEFAULT_RADIUS_MILES) -> ScoreStore:
        """Store what deliveries don't change: blocks, lot areas, and scores of subway access
        and air quality. A store that exists is left as it is."""
        if self.versions():
            return self
        fixed = f"fixed-{uuid.uuid4().hex[:8]}"
        write = lambda df, name: df.write.parquet(f"{self.path}/{fixed}/{name}")
        write(L.merge_blocks(tables.tax_lots), "blocks")
        write(tables.tax_lots.select("bbl", "area"), "lots")
        blocks = self._read(f"{fixed}/blocks")
        near = S.nearest(blocks, C.clean_entrances(tables.subway_entrances), "block")
        write(near.select("block", F.col("distance").alias("miles")), "metro")
        write(A.air_factor(A.air_by_block_year(A.aqi_by_zip_year(tables.aqi_readings), blocks)), "air")
        self._add(0, fixed, radius, [],
                  self.spark.createDataFrame([], "block int, year int, total bigint"),
                  self.spark.createDataFrame([], "block int, sv double, sa double"))
        return self

    def _add(self, number: int, fixed: str, radius: float, applied: list[str], crime: DataFrame,
             value: DataFrame) -> None:
        name = f"version-{number:06d}-{uuid.uuid4().hex[:8]}"
        write = lambda df, part: df.write.parquet(f"{self.path}/{name}/{part}")
        write(crime.groupBy("block", "year").agg(F.sum("total").alias("total")), "crime")
        write(value.groupBy("block").agg(F.sum("sv").alias("sv"), F.sum("sa").alias("sa")), "value")
        write(Sc.score_blocks(K.crime_factor(self._read(f"{name}/crime")), self._read(f"{fixed}/metro"),
                              self._read(f"{fixed}/air"), V.value_ratio(self._read(f"{name}/value"))),
              "scores")
        record = self.spark.createDataFrame([(fixed, radius, applied)],
                                            "fixed string, radius double, deliveries array<string>")
        write(record.coalesce(1), RECORD)

    def apply(self, delivery: str, complaints: DataFrame, valuations: DataFrame) -> bool:
        """Add the raw rows of a delivery; False if one of this name was applied before.

        Rows count as often as they come, also when copies come in different deliveries."""
        last = self.versions()[-1]
        record = self._read(f"{last}/{RECORD}").first()
        if delivery in record.deliveries:
            return False
        crime = K.crime_by_block_year(C.incidents_from_raw(complaints),
                                      self._read(f"{record.fixed}/blocks"), record.radius)
        value = V.value_sums(V.valuation_numbers(C.clean_valuations(valuations)),
                             self._read(f"{record.fixed}/lots"))
        self._add(int(last.split("-")[1]) + 1, record.fixed, record.radius,
                  [*record.deliveries, delivery],
                  self._read(f"{last}/crime").unionByName(crime.select("block", "year", "total")),
                  self._read(f"{last}/value").unionByName(value))
        return True

    def scores(self, back: int = 0) -> DataFrame:
        """The four scores of each block, now or ``back`` deliveries ago."""
        return self._read(f"{self.versions()[-1 - back]}/scores")

    def changes(self) -> DataFrame:
        """The scores of each block, and what the ones that deliveries can change were before
        the last delivery (NULL if the block had none)."""
        old = self.scores(back=1).select("block", F.col("crime_score").alias("old_crime_score"),
                                         F.col("value_score").alias("old_value_score"))
        return self.scores().join(old, "block", "left").select(
            "block", *SCORES, "old_crime_score", "old_value_score")
