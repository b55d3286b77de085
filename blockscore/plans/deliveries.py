"""Jobs that also deliver files, each into a fresh folder of the session's shared folder.

To choose the folder, call the job of the same name in ``jobs`` or ``pipeline`` with
``out_dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from blockscore.plans import jobs, pipeline
from blockscore.session import scratch_path


def _delivered(job: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    @wraps(job)
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return job(spark, tables_dir, out_dir=scratch_path(spark, job.__name__))
    return run


clean_complaints = _delivered(jobs.clean_complaints)
clean_valuations = _delivered(jobs.clean_valuations)
clean_entrances = _delivered(jobs.clean_entrances)
clean_raw_inputs = _delivered(jobs.clean_raw_inputs)
quarantine_complaints = _delivered(jobs.quarantine_complaints)
malformed_lot_rows = _delivered(jobs.malformed_lot_rows)
merge_blocks = _delivered(jobs.merge_blocks)
block_zip_list = _delivered(jobs.block_zip_list)
aqi_gaps = _delivered(jobs.aqi_gaps)
air_by_block_year = _delivered(jobs.air_by_block_year)
latest_complaints = _delivered(jobs.latest_complaints)
latest_valuations = _delivered(jobs.latest_valuations)
block_factors = _delivered(jobs.block_factors)
score_blocks = _delivered(jobs.score_blocks)
train_value_model = _delivered(jobs.train_value_model)
score_errors = _delivered(jobs.score_errors)
rounded_score_tables = _delivered(jobs.rounded_score_tables)
profile_inputs = _delivered(jobs.profile_inputs)
export_score_map = _delivered(pipeline.export_score_map)
