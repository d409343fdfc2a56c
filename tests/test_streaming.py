"""Streams over several arriving files, stopped and restarted, equal the batch results."""

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized_rows
from wellmart.operators.conform import conform_survey
from wellmart.plans import kpis
from wellmart.sources.surveys import clean_survey
from wellmart.streaming import monthly_kpis


def land_files(spark, small_dir, landing, months):
    """Write the export lines of the given arrival months as one file each."""
    raw = spark.read.parquet(os.path.join(small_dir, "remote_responses.parquet"))
    for month in months:
        part = raw.filter(F.date_format("received_at", "yyyy-MM") == month)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, month))
    return raw


def arrival_months(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "remote_responses.parquet"))
    return sorted(r[0] for r in raw.select(F.date_format("received_at", "yyyy-MM")).distinct().collect())


def test_monthly_kpis_accept_late_rows_and_restarts(spark, small_dir, scratch):
    months = arrival_months(spark, small_dir)
    raw = spark.read.parquet(os.path.join(small_dir, "remote_responses.parquet"))
    landing, out, ck = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))
    source = os.path.join(landing, "*")
    # Newest exports first, so older record months keep arriving later.
    order = list(reversed(months))
    land_files(spark, small_dir, landing, order[:3])
    monthly_kpis.start_monthly_kpis(spark, source, raw.schema, out, ck, max_files_per_trigger=1).awaitTermination()
    land_files(spark, small_dir, landing, order[3:])
    monthly_kpis.start_monthly_kpis(spark, source, raw.schema, out, ck, max_files_per_trigger=4).awaitTermination()
    got = monthly_kpis.read_monthly_kpis(spark, out)
    conformed = conform_survey(clean_survey(raw), with_pseudonym=False)
    partials = kpis.partial_aggregate(conformed.withColumn("month", F.trunc("record_date", "month")), ["month"])
    expected = kpis.finish(partials, ["month"], monthly_kpis.MONTHLY_MEASURES)
    assert normalized_rows(got.collect()) == normalized_rows(expected.collect())
