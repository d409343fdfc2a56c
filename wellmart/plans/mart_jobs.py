"""Named jobs over a loaded star: KPI views, analytical queries and dashboard tables.

Each job takes a session and the folder holding the star as Parquet tables
named ``mart_fact``, ``mart_work``, ``mart_demographics``, ``mart_time`` and
``mart_support``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmart.functions import recode as R
from wellmart.operators.joins import star_join as join_star
from wellmart.plans import kpis as K
from wellmart.plans import statistics as ST
from wellmart.plans.safe_release import safe_facts
from wellmart.session import materialize
from wellmart.sources.surveys import read_table

FACT, WORK, DEMOGRAPHICS, TIME, SUPPORT = "mart_fact", "mart_work", "mart_demographics", "mart_time", "mart_support"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def kpi_global(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.kpi_global(_t(spark, base_dir, FACT))


def kpi_by_work_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.kpi_by_work_mode(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def kpi_gender_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.kpi_gender_gap(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK), _t(spark, base_dir, DEMOGRAPHICS))


def work_mode_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.work_mode_impact(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def worst_remote_industries(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.worst_remote_industries(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def gender_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.gender_impact(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK), _t(spark, base_dir, DEMOGRAPHICS))


def support_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.support_impact(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def hours_band_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.hours_band_impact(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def hours_band_impact_known(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.hours_band_impact_known(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def age_band_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.age_band_impact(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK), _t(spark, base_dir, DEMOGRAPHICS))


def kpi_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.kpi_scorecard(_t(spark, base_dir, FACT))


def kpi_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.kpi_monthly_trend(_t(spark, base_dir, FACT), _t(spark, base_dir, TIME))


def dashboard_stress_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.dashboard_stress_by_mode(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def dashboard_wellbeing_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.dashboard_wellbeing_by_age(_t(spark, base_dir, FACT), _t(spark, base_dir, DEMOGRAPHICS))


def dashboard_stress_industry_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.dashboard_stress_industry_gender(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK),
                                              _t(spark, base_dir, DEMOGRAPHICS))


def dashboard_hours_vs_wellbeing(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.dashboard_hours_vs_wellbeing(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def dashboard_worst_industries(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.dashboard_worst_industries(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def approx_wellbeing_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.approx_wellbeing_quantiles(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def approx_distinct_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.approx_distinct_employees(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def test_hypotheses(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.test_hypotheses(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK), _t(spark, base_dir, DEMOGRAPHICS))


def wellbeing_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.wellbeing_drivers(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK), _t(spark, base_dir, DEMOGRAPHICS))


def audit_reidentification(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.audit_reidentification(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK), _t(spark, base_dir, DEMOGRAPHICS))


def hours_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.hours_threshold(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK))


def publish_safe_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the facts so that at least ten persons share every combination of attributes shown."""
    return materialize(safe_facts(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK), _t(spark, base_dir, DEMOGRAPHICS)), "safe-facts")


def star_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return join_star(_t(spark, base_dir, FACT), _t(spark, base_dir, WORK), _t(spark, base_dir, DEMOGRAPHICS))


def band_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hours band of every work profile."""
    work = _t(spark, base_dir, WORK)
    return work.select("work_id", R.hours_band(F.col("weekly_hours")).alias("hours_band"))
