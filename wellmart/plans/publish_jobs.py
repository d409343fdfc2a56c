"""Named jobs: publishing a star and checking the load.

Outputs go to fresh folders under the session's shared checkpoint folder;
each job returns what it wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wellmart.plans.mart_jobs import DEMOGRAPHICS, FACT, SUPPORT, TIME, WORK
from wellmart.plans.refresh import etl_full_refresh as run_refresh
from wellmart.plans.survey_jobs import REMOTE_TABLE, TECH_TABLE
from wellmart.session import fresh_work_dir
from wellmart.sources import catalog, sinks
from wellmart.sources.surveys import read_table, table_path

STAR_ORDER = (TIME, WORK, DEMOGRAPHICS, SUPPORT, FACT)

# Settings of the mart's database. Without a password in the environment the CSV fallback is used.
DEFAULT_DATABASE = sinks.JdbcSettings(user="wellmart", password=os.environ.get("WELLMART_DB_PASSWORD"), database="wellmart")


def _star(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in STAR_ORDER}


def sink_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return sinks.sink_csv(spark, _star(spark, base_dir), fresh_work_dir(spark, "csv"))


def reload_star(spark: SparkSession, base_dir: str) -> DataFrame:
    target = sinks.ParquetTarget(fresh_work_dir(spark, "star"))
    return sinks.reload_star(spark, _star(spark, base_dir), target, csv_copy=True,
                             csv_dir=fresh_work_dir(spark, "star-csv"))


def verify_load(spark: SparkSession, base_dir: str) -> DataFrame:
    target = sinks.ParquetTarget(fresh_work_dir(spark, "star"))
    manifest = sinks.reload_star(spark, _star(spark, base_dir), target, csv_copy=False)
    return sinks.verify_load(spark, manifest, target)


def sink_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    return sinks.sink_with_fallback(spark, _star(spark, base_dir), DEFAULT_DATABASE, fresh_work_dir(spark, "csv"))


def register_kpi_views(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog.register_table_views(spark, {name: table_path(base_dir, name) for name in STAR_ORDER})
    return catalog.register_kpi_views(spark, fact=FACT, work=WORK, demographics=DEMOGRAPHICS)


def etl_full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    written, _ = run_refresh(spark, table_path(base_dir, REMOTE_TABLE), table_path(base_dir, TECH_TABLE),
                             fresh_work_dir(spark, "refresh-csv"), database=DEFAULT_DATABASE)
    return written
