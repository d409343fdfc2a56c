"""Named jobs: data-quality checks of the survey exports and audits of the loaded star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wellmart.operators import audits as A
from wellmart.operators import quality as Q
from wellmart.plans.mart_jobs import DEMOGRAPHICS, FACT, SUPPORT, TIME, WORK
from wellmart.plans.survey_jobs import remote_survey, tech_survey
from wellmart.sources.surveys import read_table


def _surveys(spark: SparkSession, base_dir: str):
    return ((remote_survey(spark, base_dir), Q.REMOTE_SPEC), (tech_survey(spark, base_dir), Q.TECH_SPEC))


def _union(parts):
    parts = [p for p in parts if p is not None]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([Q.check_required_columns(spark, s, spec) for s, spec in _surveys(spark, base_dir)])


def check_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([Q.check_shape(s, spec) for s, spec in _surveys(spark, base_dir)])


def check_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([Q.check_duplicates(s, spec) for s, spec in _surveys(spark, base_dir)])


def check_populated(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([Q.check_populated(s, spec) for s, spec in _surveys(spark, base_dir)])


def check_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([Q.check_ranges(s, spec) for s, spec in _surveys(spark, base_dir)])


def validate_remote_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.validate_survey(remote_survey(spark, base_dir), Q.REMOTE_SPEC)


def validate_tech_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.validate_survey(tech_survey(spark, base_dir), Q.TECH_SPEC)


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    suites = {spec.dataset: Q.validate_survey(s, spec) for s, spec in _surveys(spark, base_dir)}
    return Q.validation_report(suites)


def _star(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def audit_row_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.audit_row_constraints(_star(spark, base_dir, (TIME, WORK, DEMOGRAPHICS, SUPPORT, FACT)))


def audit_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.audit_unique_keys(_star(spark, base_dir, (TIME, WORK, DEMOGRAPHICS, SUPPORT)))


def audit_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.audit_foreign_keys(_star(spark, base_dir, (TIME, WORK, DEMOGRAPHICS, SUPPORT, FACT)))
