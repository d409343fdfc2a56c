"""Headline KPIs per record month, kept up to date as responses stream in.

The stream keeps integer partials (counts and sums) per month of the record
date in its state store, one small row per month, and after every micro-batch
replaces the published table with the finished measures. No watermark is set:
a response dated months before its arrival still updates its month, and the
state grows only by one row per calendar month. The result equals the batch
computation over all rows received, whatever the batch sizes, order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wellmart.operators.conform import conform_survey
from wellmart.plans.kpis import PARTIALS, finish
from wellmart.sources.surveys import clean_survey
from wellmart.streaming.sources import read_export_stream

MONTHLY_MEASURES = ["avg_wellbeing", "high_stress_pct", "support_pct", "sustained_productivity_pct"]


def monthly_partials(cleaned: DataFrame) -> DataFrame:
    rows = conform_survey(cleaned, with_pseudonym=False)
    month = F.trunc("record_date", "month").alias("month")
    return rows.groupBy(month).agg(*[make().alias(name) for name, make in PARTIALS.items()])


def finish_monthly(partials: DataFrame) -> DataFrame:
    return finish(partials, ["month"], MONTHLY_MEASURES)


def start_monthly_kpis(spark: SparkSession, source: str, schema: T.StructType, output: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       fmt: str = "parquet") -> StreamingQuery:
    partials = monthly_partials(clean_survey(read_export_stream(spark, source, schema, fmt, max_files_per_trigger)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The complete state is small (one row per month); rewriting it is idempotent per batch.
        finish_monthly(batch).coalesce(1).write.mode("overwrite").parquet(output)

    writer = (partials.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_kpis(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
