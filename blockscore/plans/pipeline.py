"""The whole block scoring from raw inputs to every output, restartable.

Stages run in order and each writes its outputs below ``out_dir``. Spark's
commit protocol leaves ``_SUCCESS`` in an output folder only once it is
complete, so a run after a stop skips every stage whose outputs are all
complete and redoes the rest with ``overwrite``, which replaces partial
output. Later stages read what earlier stages wrote, which also cuts the
lineage of the long plan into short ones.

Outputs: cleaned_complaints, cleaned_valuations, cleaned_entrances (Parquet),
blocks (block,area,"zips","(lon,lat)" text), aqi_gaps (zip,year text),
scores_crime, scores_metro, scores_aqi, scores_values, scores_error
(block,score text with four decimals), data_agg_csv, scores_agg_csv,
scores_error_csv (text with a header) and scores_visualization (KML parts).
Intermediate tables are kept in ``_work``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscore.functions.curves import round_half_up
from blockscore.functions.text import block_of_bbl
from blockscore.operators import air as A
from blockscore.operators import clean as C
from blockscore.operators import crime as K
from blockscore.operators import lots as L
from blockscore.operators import models as M
from blockscore.operators import ranking as R
from blockscore.operators import scoring as Sc
from blockscore.operators import spatial as S
from blockscore.operators import value as V
from blockscore.plans import jobs
from blockscore.session import checkpoint_root, materialize, scratch_path
from blockscore.sources import exports, kml
from blockscore.sources import text as io
from blockscore.sources.tables import Tables, table_path

SCORE_COLS = ["crime_score", "metro_score", "air_score", "value_score", "error_score"]


def output_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely committed Spark output."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def scored_lots(raw_lots: DataFrame, block_scores: DataFrame) -> DataFrame:
    """Lots whose ring parses, numbered in (bbl, area, zip, ring) order, with
    their block's five scores rounded to four decimals (all 0.0 when the
    block lacks any of them) and the ring as 'lon,lat lon,lat ...' text."""
    ring = F.col("ring")
    coords = F.regexp_replace(F.expr("substring(ring, 2, length(ring) - 2)"), r"\)\(", " ")
    lots = (raw_lots.where(L.ring_is_valid(ring))
            .select("bbl", block_of_bbl("bbl").alias("block"), "area",
                    F.coalesce(F.col("zip"), F.lit(0)).alias("zip"),
                    L.ring_vertices(ring).alias("vertices"), coords.alias("coordinates")))
    complete = block_scores.where(F.greatest(*[F.col(c).isNull() for c in SCORE_COLS]) == F.lit(False))
    rounded = complete.select("block", *[round_half_up(F.col(c), 4).alias(c) for c in SCORE_COLS])
    joined = lots.join(rounded, "block", "left").fillna(0.0, subset=SCORE_COLS)
    numbered = R.number_rows(joined, ["bbl", "area", "zip", "vertices"], "cartodb_id")
    return numbered.select(
        "cartodb_id", "bbl", "block", "crime_score", "metro_score", "air_score",
        F.col("value_score").alias("property_value"), F.col("error_score").alias("error"),
        "coordinates")


class BlockScoring:
    """One run of the pipeline over ``tables_dir`` writing below ``out_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str,
                 radius: float = K.DEFAULT_RADIUS_MILES):
        self.spark, self.t, self.out, self.radius = spark, Tables(spark, tables_dir), \
            out_dir.rstrip("/"), radius
        self.made_from = self.inputs()

    def p(self, name: str) -> str:
        return f"{self.out}/{name}"

    def w(self, name: str) -> str:
        return f"{self.out}/_work/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.w(name))

    def inputs(self) -> str:
        """A digest of the radius and of the input files' names, sizes and times."""
        paths = [table_path(self.t.tables_dir, name) for name in
                 ("complaints", "tax_lots", "valuations", "subway_entrances", "aqi_readings")]
        files = (self.spark.read.format("binaryFile").load(paths)
                 .select("path", "length", F.col("modificationTime").cast("double")))
        return files.agg(F.sha2(F.concat(F.lit(f"{self.radius} "), F.to_json(F.array_sort(
            F.collect_list(F.struct(*files.columns))))), 256)).first()[0]

    def stage(self, outputs: list[str], build: Callable[[], None]) -> bool:
        """Run ``build`` unless every output is complete and made from the same inputs;
        True if it ran."""
        made_from = self.w(f"inputs/{outputs[0].rpartition('/')[2]}")
        if (all(output_complete(self.spark, o) for o in [*outputs, made_from])
                and self.spark.read.text(made_from).first()[0] == self.made_from):
            return False
        build()
        (self.spark.createDataFrame([(self.made_from,)], "value string").coalesce(1)
         .write.mode("overwrite").text(made_from))
        return True

    # --- stages ---------------------------------------------------------------
    def clean(self):
        for name, raw, cleaner in [("cleaned_complaints", self.t.complaints, C.clean_complaints),
                                   ("cleaned_valuations", self.t.valuations, C.clean_valuations),
                                   ("cleaned_entrances", self.t.subway_entrances,
                                    C.clean_entrances)]:
            self.stage([self.p(name)], lambda raw=raw, cleaner=cleaner, name=name:
                       io.write_table(cleaner(raw), self.p(name), fmt="parquet"))

    def blocks(self):
        def build():
            blocks = L.merge_blocks(self.t.tax_lots)
            io.write_table(blocks, self.w("blocks"), fmt="parquet")
            io.write_block_table(self.read("blocks"), self.p("blocks"))
        self.stage([self.w("blocks"), self.p("blocks")], build)

    def air(self):
        def build():
            zy = A.aqi_by_zip_year(self.t.aqi_readings)
            io.write_table(zy, self.w("aqi_zip_year"), fmt="parquet")
            zy = self.read("aqi_zip_year")
            io.write_table(A.aqi_gaps(zy), self.p("aqi_gaps"))
            io.write_table(A.air_factor(A.air_by_block_year(zy, self.read("blocks"))),
                           self.w("air"), fmt="parquet")
        self.stage([self.p("aqi_gaps"), self.w("air")], build)

    def crime(self):
        def build():
            cleaned = self.spark.read.parquet(self.p("cleaned_complaints"))
            by_year = K.crime_by_block_year(C.weight_incidents(cleaned), self.read("blocks"),
                                            self.radius)
            io.write_table(K.crime_factor(by_year), self.w("crime"), fmt="parquet")
        self.stage([self.w("crime")], build)

    def metro(self):
        def build():
            ents = self.spark.read.parquet(self.p("cleaned_entrances"))
            near = S.nearest(self.read("blocks"), ents, "block")
            io.write_table(near.select("block", F.col("distance").alias("miles")),
                           self.w("metro"), fmt="parquet")
        self.stage([self.w("metro")], build)

    def value(self):
        def build():
            vals = V.valuation_numbers(self.spark.read.parquet(self.p("cleaned_valuations")))
            io.write_table(V.value_per_area(vals, self.t.tax_lots), self.w("value"),
                           fmt="parquet")
        self.stage([self.w("value")], build)

    def scores(self):
        names = {"crime": ("crime", "decay", "scores_crime"),
                 "metro": ("miles", "decay", "scores_metro"),
                 "air": ("air", "decay", "scores_aqi"),
                 "value": ("value", "sigmoid", "scores_values")}

        def build():
            singles = {}
            for factor, (col, curve, out) in names.items():
                singles[factor] = Sc.score(self.read(factor), col, curve)
                io.write_table(singles[factor], self.w(out), fmt="parquet")
                io.write_score_table(self.read(out), self.p(out))
            s = {f: self.read(names[f][2]) for f in names}
            scores = (s["crime"].withColumnRenamed("score", "crime_score")
                      .join(s["metro"].withColumnRenamed("score", "metro_score"), "block")
                      .join(s["air"].withColumnRenamed("score", "air_score"), "block")
                      .join(s["value"].withColumnRenamed("score", "value_score"), "block"))
            io.write_table(scores, self.w("scores"), fmt="parquet")
            raw = Sc.block_factors(self.read("crime"), self.read("metro"), self.read("air"),
                                   self.read("value"))
            io.write_table(raw.toDF("block", "crime", "metro", "air", "propertyValue"),
                           self.p("data_agg_csv"), header=True)
            io.write_table(self.read("scores").toDF("block", "crimeScore", "metroScore",
                                                    "airScore", "valueScore"),
                           self.p("scores_agg_csv"), header=True)
        outs = [self.p(v[2]) for v in names.values()] + [self.w("scores"), self.p("data_agg_csv"),
                                                        self.p("scores_agg_csv")]
        self.stage(outs, build)

    def model(self):
        def build():
            scores = self.read("scores")
            training = M.training_rows(scores)
            pred = M.predict(training, M.fit(training, "least_squares"))
            model = scores.join(pred, "block")
            io.write_table(model, self.w("model"), fmt="parquet")
            io.write_table(self.read("model").select(
                "block", "crime_score", "metro_score", "air_score", "value_score", "prediction",
                "error").toDF("block", "crime", "metro", "air", "propertyValue", "prediction",
                              "error"), self.p("scores_error_csv"), header=True)
        self.stage([self.w("model"), self.p("scores_error_csv")], build)

    def error_scores(self):
        def build():
            model = self.read("model")
            scored = Sc.score(model.select("block", "error").where(F.col("error").isNotNull()),
                              "error", "sigmoid")
            io.write_table(model.select("block").join(scored, "block", "left"),
                           self.w("error_scores"), fmt="parquet")
            io.write_score_table(self.read("error_scores"), self.p("scores_error"))
        self.stage([self.w("error_scores"), self.p("scores_error")], build)

    def map(self):
        def build():
            kml.export_kml(scored_lots(self.t.tax_lots, self.final()), self.p("scores_visualization"))
        self.stage([self.p("scores_visualization")], build)

    def final(self) -> DataFrame:
        model = self.read("model").select("block", "crime_score", "metro_score", "air_score",
                                          "value_score", "prediction")
        errors = self.read("error_scores").withColumnRenamed("score", "error_score")
        return model.join(errors, "block", "left")

    GROUPS = [["clean"], ["blocks"], ["air", "crime", "metro", "value"], ["scores"], ["model"],
              ["error_scores"], ["map"]]

    def run(self, stop_after: str | None = None) -> DataFrame | None:
        """Run every stage (or up to ``stop_after``) and return the final score table."""
        checkpoint_root(self.spark)
        for group in self.GROUPS:
            if len(group) == 1:
                getattr(self, group[0])()
            else:
                # Independent stages: run them side by side.
                with ThreadPoolExecutor(max_workers=len(group)) as pool:
                    for f in [pool.submit(getattr(self, name)) for name in group]:
                        f.result()
            if stop_after in group:
                return None
        return self.final()


def run_block_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      radius: float = K.DEFAULT_RADIUS_MILES) -> DataFrame:
    """Run (or resume) the whole block scoring; returns the final score table."""
    out_dir = out_dir or scratch_path(spark, "block-scoring")
    return BlockScoring(spark, tables_dir, out_dir, radius).run()


def export_score_map(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Scored lots for the map; with ``out_dir`` also the KML document."""
    t = Tables(spark, tables_dir)
    scores = jobs.score_blocks(spark, tables_dir)
    model = jobs.train_value_model(spark, tables_dir, scores=scores)
    errors = jobs.score_errors(spark, tables_dir, model=model)
    block_scores = scores.join(errors.withColumnRenamed("score", "error_score"), "block", "left")
    block_scores = materialize(block_scores)
    lots = scored_lots(t.tax_lots, block_scores)
    if out_dir:
        kml.export_kml(lots, f"{out_dir}/scores_visualization")
    return lots


def score_text_exports(spark: SparkSession, exports_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """The whole block scoring from the published text exports in ``exports_dir``."""
    tables_dir = scratch_path(spark, "imported")
    exports.import_exports(spark, exports_dir, tables_dir)
    return run_block_scoring(spark, tables_dir, out_dir)


def read_score_map(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the score map and load the finished document back into a table."""
    out_dir = out_dir or scratch_path(spark, "score-map")
    export_score_map(spark, tables_dir, out_dir)
    return kml.read_kml(spark, f"{out_dir}/scores_visualization")
