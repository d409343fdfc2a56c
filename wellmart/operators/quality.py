"""Data-quality checks of the survey exports.

All the per-column counts of one survey come from a single fused aggregate
(one scan); the exact-duplicate count is a second aggregate grouped on a digest
of every export column. A check on a column the export lacks is left out, not failed.
Checks never stop a run: they return tables that callers log and keep.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmart.functions.text import cells_digest, number
from wellmart.sources.surveys import EXPORT_COLUMNS, REMOTE_EXPECTED, TECH_EXPECTED, answer_columns

log = logging.getLogger(__name__)

# Columns excluded when looking for repeated submissions: each export line has its own.
DUPLICATE_IGNORED = ("response_id", "line_no")


@dataclass(frozen=True)
class RangeRule:
    """``low <= x <= high`` with optional strict bounds; a non-number breaks it."""

    column: str
    check_name: str
    low: float
    high: float
    low_strict: bool = False
    high_strict: bool = False

    def holds(self, value):
        low = value > self.low if self.low_strict else value >= self.low
        high = value < self.high if self.high_strict else value <= self.high
        return low & high

    def broken(self, cell: Column) -> Column:
        """Whether a cell breaks the rule; a missing one does not."""
        return cell.isNotNull() & ~F.coalesce(self.holds(number(cell)), F.lit(False))


@dataclass(frozen=True)
class SurveySpec:
    """The checks of one survey export."""

    dataset: str
    expected: tuple[str, ...]
    min_columns: int
    populated: tuple[str, ...]
    ranges: tuple[RangeRule, ...] = field(default_factory=tuple)


AGE_RULE = RangeRule("Age", "age_in_range", 18, 80)
HOURS_RULE = RangeRule("Hours_Worked_Per_Week", "hours_in_range", 0, 80, low_strict=True)

REMOTE_SPEC = SurveySpec("remote", REMOTE_EXPECTED, 10,
                         ("Work_Location", "Mental_Health_Condition", "Age", "Gender"), (AGE_RULE, HOURS_RULE))
TECH_SPEC = SurveySpec("tech", TECH_EXPECTED, 15, ("Gender",), (AGE_RULE,))


def _present(survey: DataFrame, names) -> list[str]:
    return [c for c in names if c in survey.columns]


def survey_profile(survey: DataFrame, spec: SurveySpec) -> DataFrame:
    """One row of counts: rows, non-missing cells per checked column, range checks and violations."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in _present(survey, spec.populated):
        aggs.append(F.count(F.col(f"`{c}`")).alias(f"nm_{c}"))
    for rule in spec.ranges:
        if rule.column not in survey.columns:
            continue
        cell = F.col(f"`{rule.column}`")
        aggs += [F.count(cell).alias(f"chk_{rule.column}"), F.count_if(rule.broken(cell)).alias(f"vio_{rule.column}")]
    return survey.agg(*aggs)


def check_required_columns(spark: SparkSession, survey: DataFrame, spec: SurveySpec) -> DataFrame:
    """One row per expected column: whether a column of exactly that name exists (cells are not read)."""
    rows = [(spec.dataset, c, c in survey.columns) for c in spec.expected]
    missing = [c for c, (_, _, ok) in zip(spec.expected, rows) if not ok]
    if missing:
        log.warning("%s survey lacks expected columns: %s", spec.dataset, ", ".join(missing))
    schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("column_name", T.StringType()),
                           T.StructField("present", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def check_shape(survey: DataFrame, spec: SurveySpec, profile: DataFrame | None = None) -> DataFrame:
    profile = survey_profile(survey, spec) if profile is None else profile
    columns = len(answer_columns(survey))
    return profile.select(
        F.lit(spec.dataset).alias("dataset"), F.col("rows").cast("bigint").alias("rows"),
        F.lit(columns).cast("int").alias("columns"), (F.col("rows") > 0).alias("has_rows"),
        F.lit(columns >= spec.min_columns).alias("enough_columns"))


def submission_digest(survey: DataFrame) -> Column:
    """A digest of everything a respondent submitted; an export line's own ids do not count."""
    # Times count as instants: their local texts repeat when summer time ends.
    return cells_digest([F.unix_micros(F.col(f"`{c}`")) if kind == "timestamp" else F.col(f"`{c}`")
                         for c, kind in survey.dtypes if c not in DUPLICATE_IGNORED])


def check_duplicates(survey: DataFrame, spec: SurveySpec) -> DataFrame:
    """Rows repeating an earlier row on every column but the line's own ids; nulls compare equal.

    Rows meet by a 256-bit digest of their cells, so long comments are never shuffled.
    """
    groups = survey.groupBy(submission_digest(survey).alias("_row")).agg(F.count(F.lit(1)).alias("_k"))
    totals = groups.agg(F.sum("_k").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    duplicates = (rows - F.col("distinct_rows")).cast("bigint")
    return totals.select(F.lit(spec.dataset).alias("dataset"), rows.alias("rows"),
                         duplicates.alias("duplicate_rows"), (duplicates == 0).alias("passed"))


def check_populated(survey: DataFrame, spec: SurveySpec, profile: DataFrame | None = None) -> DataFrame | None:
    present = _present(survey, spec.populated)
    if not present:
        return None
    profile = survey_profile(survey, spec) if profile is None else profile
    rows = ", ".join(f"'{c}', CAST(`nm_{c}` AS BIGINT)" for c in present)
    long = profile.select(F.expr(f"stack({len(present)}, {rows}) AS (column_name, non_missing)"))
    return long.select(F.lit(spec.dataset).alias("dataset"), "column_name", "non_missing",
                       (F.col("non_missing") > 0).alias("passed"))


def check_ranges(survey: DataFrame, spec: SurveySpec, profile: DataFrame | None = None) -> DataFrame | None:
    rules = [r for r in spec.ranges if r.column in survey.columns]
    if not rules:
        return None
    profile = survey_profile(survey, spec) if profile is None else profile
    rows = ", ".join(f"'{r.column}', CAST(`chk_{r.column}` AS BIGINT), CAST(`vio_{r.column}` AS BIGINT)"
                     for r in rules)
    long = profile.select(F.expr(f"stack({len(rules)}, {rows}) AS (column_name, checked, violations)"))
    return long.select(F.lit(spec.dataset).alias("dataset"), "column_name", "checked", "violations",
                       (F.col("violations") == 0).alias("passed"))


def validate_survey(survey: DataFrame, spec: SurveySpec) -> DataFrame:
    """The survey's check suite: one row per present check with position, name, verdict and observed count."""
    profile = survey_profile(survey, spec)
    columns = len(answer_columns(survey))
    shape = [("has_rows", "`rows` > 0", "`rows`"), ("min_columns", f"{columns} >= {spec.min_columns}", f"{columns}")]
    populated = [(f"populated_{c}", f"`nm_{c}` > 0", f"`nm_{c}`") for c in _present(survey, spec.populated)]
    ranges = [(r.check_name, f"`vio_{r.column}` = 0", f"`vio_{r.column}`") for r in spec.ranges
              if r.column in survey.columns]
    # The duplicate check stands between the shape checks and the others.
    duplicates_at = len(shape) + 1
    places = [*range(1, duplicates_at), *range(duplicates_at + 1, duplicates_at + 1 + len(populated) + len(ranges))]
    items = list(zip(places, shape + populated + ranges))
    body = ", ".join(f"{place}, '{name}', {passed}, CAST({observed} AS BIGINT)" for place, (name, passed, observed) in items)
    profiled = profile.select(F.expr(f"stack({len(items)}, {body}) AS (position, check_name, passed, observed)"))
    duplicates = check_duplicates(survey, spec).select(
        F.lit(duplicates_at).alias("position"), F.lit("no_exact_duplicates").alias("check_name"),
        F.col("passed"), F.col("duplicate_rows").alias("observed"))
    out = profiled.unionByName(duplicates)
    return out.select(F.col("position").cast("int").alias("position"), "check_name", "passed",
                      F.col("observed").cast("bigint").alias("observed"))


def validation_report(suites: dict[str, DataFrame]) -> DataFrame:
    """Per-check rows, an 'ALL' summary per dataset and one overall 'ALL' row."""
    checks = None
    for dataset, suite in suites.items():
        part = suite.select(F.lit(dataset).alias("dataset"), "check_name", "passed")
        checks = part if checks is None else checks.unionByName(part)
    checks = checks.select("dataset", "check_name", "passed",
                           F.col("passed").cast("int").alias("passed_checks"), F.lit(1).alias("total_checks"))
    summary = checks.groupBy("dataset").agg(
        F.lit("ALL").alias("check_name"), F.bool_and("passed").alias("passed"),
        F.sum("passed_checks").cast("int").alias("passed_checks"),
        F.sum("total_checks").cast("int").alias("total_checks"))
    overall = summary.agg(
        F.lit("ALL").alias("dataset"), F.lit("ALL").alias("check_name"), F.bool_and("passed").alias("passed"),
        F.sum("passed_checks").cast("int").alias("passed_checks"),
        F.sum("total_checks").cast("int").alias("total_checks"))
    return checks.unionByName(summary).unionByName(overall)


def log_report(report: DataFrame) -> bool:
    """Log the report (a few dozen rows) and return the overall verdict; never raises on failure."""
    rows = report.collect()
    overall = True
    for r in rows:
        log.info("validation %s %s: %s (%s/%s)", r["dataset"], r["check_name"],
                 "PASS" if r["passed"] else "FAIL", r["passed_checks"], r["total_checks"])
        if r["dataset"] == "ALL":
            overall = bool(r["passed"])
    if not overall:
        log.warning("validation failed; the run continues")
    return overall


__all__ = [
    "EXPORT_COLUMNS", "REMOTE_SPEC", "TECH_SPEC", "SurveySpec", "RangeRule", "survey_profile",
    "check_required_columns", "check_shape", "check_duplicates", "check_populated", "check_ranges",
    "validate_survey", "validation_report", "log_report",
]
