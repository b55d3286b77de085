"""Jobs over a folder of raw input tables.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame built
from the operators; jobs whose results are also kept as files take an
optional ``out_dir`` and write them there, replacing earlier output. The
folder holds one Parquet file per raw input (complaints, tax_lots,
valuations, subway_entrances, aqi_readings, air_responses, air_survey,
area_zips).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscore.functions.geo import flat_miles
from blockscore.functions.text import borough_of_block, strip
from blockscore.operators import air as A
from blockscore.operators import clean as C
from blockscore.operators import crime as K
from blockscore.operators import current as U
from blockscore.operators import lots as L
from blockscore.operators import models as M
from blockscore.operators import profile as P
from blockscore.operators import ranking as R
from blockscore.operators import scoring as Sc
from blockscore.operators import spatial as S
from blockscore.operators import value as V
from blockscore.session import checkpoint_root, materialize
from blockscore.sources import current_table
from blockscore.sources import text as io
from blockscore.sources.tables import Tables

RADIUS_MILES = 0.5
SCORE_FILES = {"crime": "scores_crime", "metro": "scores_metro", "air": "scores_aqi",
               "value": "scores_values"}


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- lots and blocks ----------------------------------------------------------------

def parse_lots(spark, tables_dir):
    """Lots whose outline parses, with block key and vertex list."""
    return L.parse_lots(_t(spark, tables_dir).tax_lots)


def malformed_lot_rows(spark, tables_dir, out_dir=None):
    """Lot rows whose outline cannot be parsed (a quarantine table)."""
    bad = L.malformed_lots(_t(spark, tables_dir).tax_lots)
    if out_dir:
        io.write_table(bad, f"{out_dir}/malformed_lots", fmt="parquet")
        bad = spark.read.parquet(f"{out_dir}/malformed_lots")
    return bad


def distinct_lots(spark, tables_dir):
    """One lot per BBL, the smallest version."""
    return L.distinct_lots(parse_lots(spark, tables_dir))


def duplicate_lot_conflicts(spark, tables_dir):
    """BBLs listed more than once, with copies and distinct versions."""
    return L.duplicate_lot_conflicts(_t(spark, tables_dir).tax_lots)


def block_rollup(spark, tables_dir):
    """Area, non-zero zips, lot and vertex counts per block."""
    return L.block_rollup(distinct_lots(spark, tables_dir))


def block_hulls(spark, tables_dir):
    """Counter-clockwise convex hull and its area per block."""
    return L.block_hulls(distinct_lots(spark, tables_dir))


def merge_blocks(spark, tables_dir, out_dir=None):
    """Blocks: total area, zips and hull centroid."""
    blocks = L.merge_blocks(_t(spark, tables_dir).tax_lots)
    if out_dir:
        blocks = materialize(blocks)
        io.write_block_table(blocks, f"{out_dir}/blocks")
    return blocks


def block_zip_list(spark, tables_dir, out_dir=None):
    """Distinct zips of all blocks, as sent to the air quality service."""
    zips = L.block_zip_list(merge_blocks(spark, tables_dir))
    if out_dir:
        zips = materialize(zips)
        io.write_table(zips, f"{out_dir}/zipcodes")
    return zips


# --- cleaning -------------------------------------------------------------------------

def clean_complaints(spark, tables_dir, out_dir=None):
    """Complaint rows with the eight needed fields present."""
    cleaned = C.clean_complaints(_t(spark, tables_dir).complaints)
    if out_dir:
        io.write_table(cleaned, f"{out_dir}/cleaned_complaints")
    return cleaned


def clean_valuations(spark, tables_dir, out_dir=None):
    """Valuation rows with the ten kept fields present."""
    cleaned = C.clean_valuations(_t(spark, tables_dir).valuations)
    if out_dir:
        io.write_table(cleaned, f"{out_dir}/cleaned_valuations")
    return cleaned


def clean_entrances(spark, tables_dir, out_dir=None):
    """Subway entrances with an id and a well-formed point."""
    cleaned = C.clean_entrances(_t(spark, tables_dir).subway_entrances)
    if out_dir:
        io.write_table(cleaned, f"{out_dir}/cleaned_entrances")
    return cleaned


def clean_raw_inputs(spark, tables_dir, out_dir=None):
    """Clean complaints, valuations and entrances; rows read and written per output.

    With ``out_dir`` the three cleaned tables are written (replacing earlier
    output) and ``rows_written`` is counted from what was written."""
    t = _t(spark, tables_dir)
    outputs = [("cleaned_complaints", t.complaints, C.clean_complaints),
               ("cleaned_valuations", t.valuations, C.clean_valuations),
               ("cleaned_entrances", t.subway_entrances, C.clean_entrances)]
    parts = []
    for name, raw, cleaner in outputs:
        cleaned = cleaner(raw)
        if out_dir:
            io.write_table(cleaned, f"{out_dir}/{name}", fmt="parquet")
            cleaned = spark.read.parquet(f"{out_dir}/{name}")
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        written = cleaned.agg(F.count(F.lit(1)).alias("rows_written"))
        parts.append(read.select(F.lit(name).alias("output"), "rows_read",
                                 written.select("rows_written").scalar().alias("rows_written")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_raw_entrances(spark, tables_dir):
    """Subway entrance rows before cleaning."""
    return _t(spark, tables_dir).subway_entrances.agg(F.count(F.lit(1)).alias("n"))


def weight_incidents(spark, tables_dir):
    """Cleaned complaints as weighted incidents with year and position."""
    return C.weight_incidents(C.clean_complaints(_t(spark, tables_dir).complaints))


def quarantine_complaints(spark, tables_dir, out_dir=None):
    """Complaint rows that cannot become incidents, with the first reason."""
    bad = C.quarantine_complaints(_t(spark, tables_dir).complaints)
    if out_dir:
        io.write_table(bad, f"{out_dir}/quarantined_complaints", fmt="parquet")
        bad = spark.read.parquet(f"{out_dir}/quarantined_complaints")
    return bad


def filter_air_survey(spark, tables_dir):
    """PM2.5 survey values at the UHF42 level."""
    return C.filter_air_survey(_t(spark, tables_dir).air_survey)


def area_zip_pairs(spark, tables_dir):
    """Neighbourhood crosswalk, one row per (area, zip)."""
    return C.area_zip_pairs(_t(spark, tables_dir).area_zips)


def late_complaints(spark, tables_dir):
    """Complaints received more than thirty days after they occurred."""
    return C.late_complaints(_t(spark, tables_dir).complaints)


# --- crime -------------------------------------------------------------------------------

def _incidents(spark, tables_dir, keep=None):
    return C.incidents_from_raw(_t(spark, tables_dir).complaints, keep)


def complaint_block_pairs(spark, tables_dir):
    """Each incident paired with every block whose half-mile box holds it."""
    return K.complaint_block_pairs(_incidents(spark, tables_dir),
                                   merge_blocks(spark, tables_dir), RADIUS_MILES)


def crime_by_block_year(spark, tables_dir):
    """Weighted complaint totals per block and report year within the box."""
    return K.crime_by_block_year(_incidents(spark, tables_dir),
                                 merge_blocks(spark, tables_dir), RADIUS_MILES)


def crime_factor(spark, tables_dir):
    """Mean yearly crime total per block."""
    return K.crime_factor(crime_by_block_year(spark, tables_dir))


def crime_by_block_hour(spark, tables_dir):
    """Incidents and weights per block and hour of occurrence, to score night-time safety."""
    hour_text = F.substring_index(F.col("cmplnt_fr_tm"), ":", 1)
    hour = F.when(F.col("cmplnt_fr_tm").rlike(r"^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$")
                  & (hour_text.try_cast("int") < 24), hour_text.try_cast("int"))
    incidents = _incidents(spark, tables_dir, keep=["cmplnt_fr_tm"]).withColumn("hour", hour)
    return K.crime_by_block_hour(incidents, merge_blocks(spark, tables_dir), RADIUS_MILES)


def crime_trend_by_block(spark, tables_dir):
    """Per block, the yearly change of its crime total (least-squares slope)."""
    return K.crime_trend(crime_by_block_year(spark, tables_dir))


def crime_by_block_category(spark, tables_dir):
    """Counts and weights per block, year and offence category."""
    return K.crime_by_block_category(_incidents(spark, tables_dir),
                                     merge_blocks(spark, tables_dir), RADIUS_MILES)


def crime_radius_sweep(spark, tables_dir):
    """Crime totals per block and year for radii 0.25, 0.5 and 1 mile."""
    return K.crime_radius_sweep(_incidents(spark, tables_dir), merge_blocks(spark, tables_dir))


def crime_within_circle(spark, tables_dir):
    """Crime totals per block and year within a half-mile circle."""
    return K.crime_within_circle(_incidents(spark, tables_dir),
                                 merge_blocks(spark, tables_dir), RADIUS_MILES)


def complaints_within_km(spark, tables_dir):
    """Incidents within one great-circle kilometre of each block centroid."""
    return K.count_within_km(_incidents(spark, tables_dir), merge_blocks(spark, tables_dir), 1.0)


def crime_by_precinct_year(spark, tables_dir):
    """Incident counts and weights per precinct and year."""
    return K.crime_by_precinct_year(_incidents(spark, tables_dir, keep=["addr_pct_cd"]))


def top_crime_blocks_by_borough(spark, tables_dir):
    """The ten blocks with the highest crime factor in each borough."""
    return K.top_blocks_by_borough(crime_factor(spark, tables_dir), "crime", 10)


def approx_distinct_complaints_per_precinct(spark, tables_dir):
    """Approximate distinct complaint numbers and exact rows per precinct."""
    precinct = F.coalesce(strip("addr_pct_cd"), F.lit(""))
    return (_t(spark, tables_dir).complaints.groupBy(precinct.alias("precinct"))
            .agg(F.approx_count_distinct("cmplnt_num", 0.01).alias("complaints"),
                 F.count(F.lit(1)).alias("rows")))


# --- current versions --------------------------------------------------------------------

COMPLAINT_CURRENT_COLS = ["rpt_dt", "ky_cd", "law_cat_cd", "boro_nm", "addr_pct_cd",
                          "latitude", "longitude"]


def latest_complaints(spark, tables_dir, out_dir=None):
    """The latest received version of each complaint, with its version count.

    With ``out_dir`` the rows are merged as one batch into the versioned
    current table ``out_dir/current_complaints`` (a replay changes nothing)."""
    rows = _t(spark, tables_dir).complaints
    if out_dir:
        return current_table.merge_batch(spark, f"{out_dir}/current_complaints", rows,
                                         ["cmplnt_num"], COMPLAINT_CURRENT_COLS)
    return U.latest_per_key(rows, ["cmplnt_num"], COMPLAINT_CURRENT_COLS)


def latest_valuations(spark, tables_dir, out_dir=None):
    """The latest received valuation per lot and year (merged into
    ``out_dir/current_valuations`` when given)."""
    if out_dir:
        cols = [c for c in C.VALUATION_FIELDS if c not in ("bble", "year")]
        merged = current_table.merge_batch(spark, f"{out_dir}/current_valuations",
                                           _t(spark, tables_dir).valuations, ["bble", "year"],
                                           cols)
        return merged.select("bble", "year", "cur_fv_l", "lnd_area", "received_at")
    return _latest_valuation_rows(spark, tables_dir).select(
        "bble", "year", "cur_fv_l", "lnd_area", "received_at")


def _latest_valuation_rows(spark, tables_dir):
    cols = [c for c in C.VALUATION_FIELDS if c not in ("bble", "year")]
    return U.latest_per_key(_t(spark, tables_dir).valuations, ["bble", "year"], cols)


def crime_by_block_year_latest(spark, tables_dir):
    """Crime totals per block and year over the latest version of each complaint."""
    incidents = C.incidents_from_raw(latest_complaints(spark, tables_dir))
    return K.crime_by_block_year(incidents, merge_blocks(spark, tables_dir), RADIUS_MILES)


def value_per_area_latest(spark, tables_dir):
    """Block value per square foot from the latest valuations and one row per lot."""
    latest = C.clean_valuations(_latest_valuation_rows(spark, tables_dir))
    lots = distinct_lots(spark, tables_dir).select("bbl", "area")
    return V.value_per_area(V.valuation_numbers(latest), lots)


# --- air ---------------------------------------------------------------------------------

def aqi_by_zip_year(spark, tables_dir):
    """Mean index per zip and year over distinct readings; -1 marks gaps."""
    return A.aqi_by_zip_year(_t(spark, tables_dir).aqi_readings)


def aqi_plain_mean(spark, tables_dir):
    """Mean index per zip and year over all valid readings."""
    return A.aqi_by_zip_year(_t(spark, tables_dir).aqi_readings, distinct=False)


def aqi_gaps(spark, tables_dir, out_dir=None):
    """Zip-years whose readings are all missing."""
    gaps = A.aqi_gaps(aqi_by_zip_year(spark, tables_dir))
    if out_dir:
        gaps = materialize(gaps)
        io.write_table(gaps, f"{out_dir}/aqi_gaps")
    return gaps


def aqi_year_means(spark, tables_dir):
    """Citywide mean index per year, gaps counted as -1."""
    return A.aqi_year_means(aqi_by_zip_year(spark, tables_dir))


def impute_aqi(spark, tables_dir):
    """Zip-year index with gaps filled by the year mean."""
    zy = aqi_by_zip_year(spark, tables_dir)
    return A.impute_aqi(zy, A.aqi_year_means(zy))


def air_by_block_year(spark, tables_dir, out_dir=None):
    """Yearly index per block over its zips."""
    zy = aqi_by_zip_year(spark, tables_dir)
    if out_dir:
        io.write_table(A.aqi_gaps(zy), f"{out_dir}/aqi_gaps")
    return A.air_by_block_year(zy, merge_blocks(spark, tables_dir))


def air_by_block_excluding_gaps(spark, tables_dir):
    """Block index whose year means leave the gaps out."""
    return A.air_by_block_year(aqi_by_zip_year(spark, tables_dir),
                               merge_blocks(spark, tables_dir), exclude_missing=True)


def air_factor(spark, tables_dir):
    """Mean yearly index per block."""
    return A.air_factor(air_by_block_year(spark, tables_dir))


def pm25_from_responses(spark, tables_dir):
    """PM2.5 index of every stored service reply."""
    return A.pm25_from_responses(_t(spark, tables_dir).air_responses)


def service_aqi_by_zip_year(spark, tables_dir):
    """Yearly PM2.5 index per zip from the latest reply per zip and day."""
    return A.service_aqi_by_zip_year(pm25_from_responses(spark, tables_dir))


def air_by_block_from_service(spark, tables_dir):
    """Yearly block index built from the service replies."""
    zy = service_aqi_by_zip_year(spark, tables_dir).select("zip", "year", "aqi")
    return A.air_by_block_year(zy, merge_blocks(spark, tables_dir))


def pm25_by_zip(spark, tables_dir):
    """Mean survey PM2.5 per zip through the crosswalk."""
    return A.pm25_by_zip(filter_air_survey(spark, tables_dir), area_zip_pairs(spark, tables_dir))


def pm25_by_block(spark, tables_dir):
    """Mean survey PM2.5 per block over its zips."""
    return A.pm25_by_block(pm25_by_zip(spark, tables_dir), merge_blocks(spark, tables_dir))


def profile_air_survey(spark, tables_dir):
    """Area ids and PM2.5 range of the filtered survey."""
    return A.profile_air_survey(filter_air_survey(spark, tables_dir))


# --- subway ------------------------------------------------------------------------------

def _entrances(spark, tables_dir):
    return C.clean_entrances(_t(spark, tables_dir).subway_entrances)


def nearest_entrance(spark, tables_dir):
    """Nearest cleaned entrance of each block centroid and its flat distance in miles."""
    near = S.nearest(merge_blocks(spark, tables_dir), _entrances(spark, tables_dir), "block",
                     metric="flat", target_cols=("entrance_id",))
    return near.select("block", F.col("t_entrance_id").alias("entrance_id"),
                       F.col("t_lon").alias("lon"), F.col("t_lat").alias("lat"),
                       F.col("distance").alias("miles"))


def metro_distance(spark, tables_dir):
    """Flat distance in miles from each block centroid to the nearest entrance."""
    near = S.nearest(merge_blocks(spark, tables_dir), _entrances(spark, tables_dir), "block",
                     metric="flat")
    return near.select("block", F.col("distance").alias("miles"))


def nearest_entrance_km(spark, tables_dir):
    """Great-circle km to the nearest entrance; infinity if there is none."""
    near = S.nearest(merge_blocks(spark, tables_dir), _entrances(spark, tables_dir), "block",
                     metric="sphere")
    return near.select("block", F.coalesce(F.col("distance"), F.lit(float("inf"))).alias("km"))


def _within_half_mile(points, blocks):
    """Each of the distinct ``points`` with every block whose centroid is within half a
    flat mile."""
    cells, cell = K.box_cells(blocks, RADIUS_MILES)
    d = flat_miles(F.col("lat"), F.col("lon"), F.col("b_lat"), F.col("b_lon"))
    return S.grid_candidates(cells, points.distinct(), cell).where(d <= RADIUS_MILES)


def _for_all_blocks(blocks, counts, name):
    """``counts`` with 0 for the blocks that have none."""
    return (blocks.select("block").join(counts, "block", "left")
            .select("block", F.coalesce(name, F.lit(0)).cast("bigint").alias(name)))


def entrances_within_half_mile(spark, tables_dir):
    """Distinct entrances within half a flat mile of each block centroid."""
    blocks = merge_blocks(spark, tables_dir)
    near = _within_half_mile(_entrances(spark, tables_dir), blocks)
    return _for_all_blocks(blocks, near.groupBy("block").agg(F.count(F.lit(1)).alias("n")), "n")


def subway_lines_within_half_mile(spark, tables_dir):
    """Distinct subway lines (the entrance's line field split on '-') served by the
    cleaned entrances within half a flat mile of each block centroid; 0 if none."""
    blocks = merge_blocks(spark, tables_dir)
    ents = C.clean_entrances(_t(spark, tables_dir).subway_entrances, keep=["line"])
    lines = (ents.select("lat", "lon", F.explode(F.split(F.trim("line"), "-")).alias("line"))
             .where(F.length("line") > 0))
    counts = (_within_half_mile(lines, blocks).select("block", "line").distinct()
              .groupBy("block").agg(F.count(F.lit(1)).alias("lines")))
    return _for_all_blocks(blocks, counts, "lines")


# --- property value ----------------------------------------------------------------------

def _values(spark, tables_dir, keep=None):
    return V.valuation_numbers(C.clean_valuations(_t(spark, tables_dir).valuations), keep)


def lot_value_pairs(spark, tables_dir):
    """Every (cleaned valuation, listed lot) pair with equal BBL."""
    return V.lot_value_pairs(_values(spark, tables_dir), _t(spark, tables_dir).tax_lots)


def value_per_area(spark, tables_dir):
    """Land value per square foot of each block over all pairs."""
    return V.value_per_area(_values(spark, tables_dir), _t(spark, tables_dir).tax_lots)


def block_value_by_year(spark, tables_dir):
    """Land value per square foot per block and valuation year."""
    return V.value_per_area(_values(spark, tables_dir, keep=["year"]),
                            _t(spark, tables_dir).tax_lots, by=["year"])


def valuation_orphans(spark, tables_dir):
    """Cleaned valuation BBLs that match no lot."""
    t = _t(spark, tables_dir)
    return V.valuation_orphans(C.clean_valuations(t.valuations), t.tax_lots)


def lots_without_valuation(spark, tables_dir):
    """Lots that no cleaned valuation names."""
    t = _t(spark, tables_dir)
    return V.lots_without_valuation(t.tax_lots, C.clean_valuations(t.valuations))


def approx_value_quantiles(spark, tables_dir):
    """Approximate median and 90th percentile of block value per borough."""
    return Sc.value_quantiles(value_per_area(spark, tables_dir))


# --- scores and models -------------------------------------------------------------------

class Factors:
    """The four block factors of one input folder, sharing one block table.

    Each factor is computed once and kept (it is read by its score's mean and
    by the score itself, and often by several joins)."""

    def __init__(self, spark, tables_dir, blocks=None):
        self.spark, self.tables_dir = spark, tables_dir
        if blocks is None:
            # Every factor starts from the blocks: compute their geometry once.
            self.geometry = materialize(L.block_geometry(distinct_lots(spark, tables_dir)))
            blocks = self.geometry.select("block", "area", "zips", "lon", "lat")
        else:
            self.geometry = None
        self.blocks = blocks
        self._memo = {}

    def _keep(self, name, build):
        if name not in self._memo:
            self._memo[name] = materialize(build())
        return self._memo[name]

    def crime_by_block_year(self):
        return self._keep("crime_by_block_year", lambda: K.crime_by_block_year(
            _incidents(self.spark, self.tables_dir), self.blocks, RADIUS_MILES))

    def crime(self):
        return self._keep("crime", lambda: K.crime_factor(self.crime_by_block_year()))

    def metro(self):
        def build():
            near = S.nearest(self.blocks, _entrances(self.spark, self.tables_dir), "block")
            return near.select("block", F.col("distance").alias("miles"))
        return self._keep("metro", build)

    def air(self):
        return self._keep("air", lambda: A.air_factor(A.air_by_block_year(
            aqi_by_zip_year(self.spark, self.tables_dir), self.blocks)))

    def value(self):
        return self._keep("value", lambda: value_per_area(self.spark, self.tables_dir))

    def compute_all(self):
        """Materialize the four factors concurrently: they are independent, and
        small jobs leave the cluster idle when they run one after another."""
        checkpoint_root(self.spark)
        with ThreadPoolExecutor(max_workers=4) as pool:
            for f in [pool.submit(m) for m in (self.crime, self.metro, self.air, self.value)]:
                f.result()
        return self


def block_factors(spark, tables_dir, out_dir=None):
    """The four raw factors of blocks that have all four."""
    f = Factors(spark, tables_dir).compute_all()
    wide = Sc.block_factors(f.crime(), f.metro(), f.air(), f.value())
    if out_dir:
        io.write_table(wide.toDF("block", "crime", "metro", "air", "propertyValue"),
                       f"{out_dir}/data_agg_csv", header=True)
    return wide


def _joined_scores(singles: dict[str, DataFrame]) -> DataFrame:
    """Inner join of the four single-score tables into the wide score table."""
    return (singles["crime"].withColumnRenamed("score", "crime_score")
            .join(singles["metro"].withColumnRenamed("score", "metro_score"), "block")
            .join(singles["air"].withColumnRenamed("score", "air_score"), "block")
            .join(singles["value"].withColumnRenamed("score", "value_score"), "block"))


def _single_scores(f: Factors) -> dict[str, DataFrame]:
    return {"crime": Sc.score(f.crime(), "crime", "decay"),
            "metro": Sc.score(f.metro(), "miles", "decay"),
            "air": Sc.score(f.air(), "air", "decay"),
            "value": Sc.score(f.value(), "value", "sigmoid")}


def score_blocks(spark, tables_dir, out_dir=None, factors=None):
    """Crime, metro, air and value scores of blocks that have all four factors."""
    f = (factors or Factors(spark, tables_dir)).compute_all()
    singles = _single_scores(f)
    scores = _joined_scores(singles)
    if out_dir:
        for name, table in singles.items():
            io.write_score_table(table, f"{out_dir}/{SCORE_FILES[name]}")
        io.write_table(Sc.block_factors(f.crime(), f.metro(), f.air(), f.value())
                       .toDF("block", "crime", "metro", "air", "propertyValue"),
                       f"{out_dir}/data_agg_csv", header=True)
        io.write_table(scores.toDF("block", "crimeScore", "metroScore", "airScore", "valueScore"),
                       f"{out_dir}/scores_agg_csv", header=True)
    return scores


def model_training_rows(spark, tables_dir):
    """Features (three scores and the borough) and label (value score) per block."""
    return M.training_rows(score_blocks(spark, tables_dir))


def _training(spark, tables_dir):
    # One row per block, read twice (statistics, then predictions): keep it.
    return materialize(model_training_rows(spark, tables_dir))


def train_value_model(spark, tables_dir, out_dir=None, scores=None):
    """Exact least-squares value model: prediction and relative squared error per block."""
    scores = scores if scores is not None else score_blocks(spark, tables_dir)
    scores = materialize(scores)
    training = M.training_rows(scores)
    weights = M.fit(training, "least_squares")
    pred = M.predict(training, weights)
    out = materialize(scores.join(pred, "block")).select(
        "block", "crime_score", "metro_score", "air_score", "value_score", "prediction", "error")
    if out_dir:
        io.write_table(out.toDF("block", "crime", "metro", "air", "propertyValue", "prediction",
                                "error"), f"{out_dir}/scores_error_csv", header=True)
    return out


def value_residual_by_block(spark, tables_dir):
    """Per scored block: centroid, value score, model prediction and residual
    (value score - prediction), a map layer of over- and under-valued blocks."""
    f = Factors(spark, tables_dir).compute_all()
    model = train_value_model(spark, tables_dir, scores=score_blocks(spark, tables_dir, factors=f))
    return (model.join(f.blocks.select("block", "lon", "lat"), "block")
            .select("block", "lon", "lat", "value_score", "prediction",
                    (F.col("value_score") - F.col("prediction")).alias("residual")))


def score_errors(spark, tables_dir, out_dir=None, model=None):
    """Sigmoid score of each block's model error relative to the mean error."""
    model = model if model is not None else train_value_model(spark, tables_dir)
    model = materialize(model)
    errors = model.select("block", "error").where(F.col("error").isNotNull())
    scored = Sc.score(errors, "error", "sigmoid")
    out = model.select("block").join(scored, "block", "left")
    if out_dir:
        io.write_score_table(out, f"{out_dir}/scores_error")
    return out


def ridge_value_model(spark, tables_dir, reg: float = 0.01):
    """Value model with an L2 penalty."""
    training = _training(spark, tables_dir)
    return M.predict(training, M.fit(training, "ridge", reg))


def lasso_value_model(spark, tables_dir, reg: float = 0.01):
    """Value model with an L1 penalty."""
    training = _training(spark, tables_dir)
    return M.predict(training, M.fit(training, "lasso", reg))


def fit_value_model_sgd(spark, tables_dir, step: float = 0.01):
    """Value model by gradient descent, step 0.01, 10 * rows iterations."""
    training = _training(spark, tables_dir)
    return M.predict(training, M.fit(training, "sgd", step=step))


def per_borough_models(spark, tables_dir):
    """One least-squares model per borough."""
    return M.per_borough_predictions(_training(spark, tables_dir))


def score_correlations(spark, tables_dir):
    """Pearson correlation of the value score with each other score, per borough."""
    return Sc.score_correlations(model_training_rows(spark, tables_dir))


def block_score_rank(spark, tables_dir):
    """Rank of each scored block within its borough by value score."""
    scores = score_blocks(spark, tables_dir).where(F.col("value_score").isNotNull())
    ranked = R.rank_within(scores.select("block", borough_of_block("block").alias("borough"),
                                         "value_score"), "borough", "value_score")
    return ranked.select("block", "borough", "value_score", "rank", "blocks")


def rounded_score_tables(spark, tables_dir, out_dir=None):
    """The five single-score tables rounded to four decimals (written as
    headerless block,score text tables below ``out_dir`` when given)."""
    f = Factors(spark, tables_dir).compute_all()
    singles = _single_scores(f)
    scores = _joined_scores(singles)
    singles["error"] = score_errors(spark, tables_dir,
                                    model=train_value_model(spark, tables_dir, scores=scores))
    if out_dir:
        files = SCORE_FILES | {"error": "scores_error"}
        for name, table in singles.items():
            io.write_score_table(table, f"{out_dir}/{files[name]}")
    return Sc.rounded_scores(singles)


def block_summary(spark, tables_dir):
    """One wide row per block: lots, area, raw factors and scores (NULL when absent)."""
    f = Factors(spark, tables_dir).compute_all()
    rollup = f.geometry.select("block", "lots", "area")
    scores = score_blocks(spark, tables_dir, factors=f)
    return (f.blocks.select("block")
            .join(rollup, "block", "left")
            .join(f.crime(), "block", "left")
            .join(f.metro().withColumnRenamed("miles", "metro"), "block", "left")
            .join(f.air(), "block", "left")
            .join(f.value().withColumnRenamed("value", "property_value"), "block", "left")
            .join(scores, "block", "left")
            .select("block", "lots", "area", "crime", "metro", "air", "property_value",
                    "crime_score", "metro_score", "air_score", "value_score"))


# --- profiles ----------------------------------------------------------------------------

def profile_inputs(spark, tables_dir, out_dir=None):
    """Profile of every text column of the raw complaints and valuations."""
    t = _t(spark, tables_dir)
    profiles = {"complaints": P.profile_columns(t.complaints, "complaints",
                                                ["received_at", "cmplnt_num"]),
                "valuations": P.profile_columns(t.valuations, "valuations", ["received_at", "bble"])}
    if out_dir:
        for name, profile in profiles.items():
            io.write_table(profile, f"{out_dir}/profile_{name}", fmt="parquet")
            profiles[name] = spark.read.parquet(f"{out_dir}/profile_{name}")
    return profiles["complaints"].unionByName(profiles["valuations"])
