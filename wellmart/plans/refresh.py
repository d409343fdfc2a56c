"""The monthly full refresh: read, validate, build the star, publish, report.

Only metadata and small summaries reach the driver: the validation report (a
few dozen rows) and per-table row counts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wellmart.operators import quality as Q
from wellmart.operators.facts import build_star
from wellmart.session import materialize, temporary_tables
from wellmart.sources import sinks
from wellmart.sources.surveys import extract_surveys

log = logging.getLogger(__name__)

RESULT_SCHEMA = sinks.SINK_SCHEMA


def etl_full_refresh(spark: SparkSession, remote_path: str, tech_path: str, csv_dir: str,
                     database: sinks.JdbcSettings | None = None, year: int = 2024, keys: str = "exact",
                     fmt: str = "parquet", salt: str = "") -> tuple[DataFrame, DataFrame]:
    """Run the whole job; return (what was written per table, the validation report).

    The report is logged and written to the shared folder but never stops the job. An empty remote
    survey stops it before anything is written (empty result). Otherwise the
    five star tables are built from the remote survey and replaced, dimensions
    before the fact, in the database when every load succeeds, else as CSV
    folders. Ids are deterministic, so a rerun after a stop rewrites the same
    tables.
    """
    surveys, _ = extract_surveys(spark, remote_path, tech_path, fmt=fmt)
    remote, tech = surveys["remote"], surveys["tech"]
    for survey, spec in ((remote, Q.REMOTE_SPEC), (tech, Q.TECH_SPEC)):
        Q.check_required_columns(spark, survey, spec)
    # The report is kept as a small table in the shared folder and read from there.
    report = materialize(Q.validation_report({"remote": Q.validate_survey(remote, Q.REMOTE_SPEC),
                                              "tech": Q.validate_survey(tech, Q.TECH_SPEC)}), "validation-report")
    Q.log_report(report)
    if remote.isEmpty():
        log.warning("the remote survey has no rows; nothing is written")
        return spark.createDataFrame([], RESULT_SCHEMA), report
    with temporary_tables(spark):
        star = build_star(spark, remote, year=year, keys=keys, salt=salt)
        written = sinks.sink_with_fallback(spark, star.tables(), database, csv_dir)
    return written, report
