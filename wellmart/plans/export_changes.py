"""What each new export changes: shifted answers, and KPIs that late responses still move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellmart.operators.conform import conform_survey
from wellmart.plans.kpis import PARTIALS, finish, partial_aggregate
from wellmart.sources.surveys import answer_columns

# Answers that are new in every export by their nature.
NOT_COMPARED = ("Date", "timestamp", "comments")

REVISED = ["avg_wellbeing", "high_stress_pct", "support_pct", "sustained_productivity_pct"]


def survey_drift(survey: DataFrame) -> DataFrame:
    """Each export file against all earlier ones, question by question.

    Returns source_file, column_name, n, missing, new_answers and drift: half the sum
    of the differences between the answers' shares now and before, null for the
    first file. Rows become counts per file, question and answer in one pass, map-side. Only
    answers that a file holds are looked up in earlier ones; what the others had is one less the rest.
    """
    questions = [c for c in answer_columns(survey) if c not in NOT_COMPARED]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("answer")) for c in questions])
    counts = survey.select("source_file", F.inline(cells)).groupBy("source_file", "column_name", "answer").agg(F.count(F.lit(1)).alias("k"))
    # One row per file and answer, however often it was given.
    earlier = Window.partitionBy("column_name", "answer").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    compared = counts.withColumn("k_before", F.sum("k").over(earlier))
    # One row per file.
    files = survey.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    shares = compared.join(F.broadcast(files.withColumn("n_before", F.sum("n").over(before))), "source_file")
    now, then = F.col("k") / F.col("n"), F.coalesce("k_before", F.lit(0)) / F.col("n_before")
    drift = (F.sum(F.abs(now - then)) + 1 - F.sum(then)) / 2
    return shares.groupBy("source_file", "column_name").agg(
        F.first("n").alias("n"), F.coalesce(F.sum(F.when(F.col("answer").isNull(), F.col("k"))), F.lit(0)).alias("missing"),
        F.count_if(F.col("answer").isNotNull() & F.col("k_before").isNull()).alias("new_answers"),
        # Rounding may leave the result a little outside of 0 to 1.
        F.when(F.first("n_before").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), drift))).alias("drift"))


def utc_month(time: Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def kpi_revisions(survey: DataFrame) -> DataFrame:
    """The KPIs of each record month as they stood after every month in which responses for it arrived.

    ``settled`` says that no later arrival changed any of the four. The responses
    are reduced to sums per record and arrival month first, which are then added up over the arrivals.
    """
    rows = conform_survey(survey, with_pseudonym=False, carry=("received_at",)).withColumns({
        "month": F.trunc("record_date", "month"), "arrival_month": utc_month(F.col("_raw_received_at"))})
    arrived = partial_aggregate(rows, ["month", "arrival_month"])
    order = Window.partitionBy("month").orderBy("arrival_month")
    so_far = arrived.select("month", "arrival_month", F.col("n").alias("new_rows"), *[F.sum(c).over(order).alias(c) for c in PARTIALS])
    kpis = finish(so_far, ["month", "arrival_month", "new_rows"], REVISED)
    values = F.struct(*REVISED)
    moves = kpis.withColumn("moves", ~F.coalesce(F.lead(values).over(order), values).eqNullSafe(values))
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return moves.withColumn("settled", ~F.max("moves").over(later)).select(
        "month", "arrival_month", "new_rows", "n", *REVISED, "settled")
