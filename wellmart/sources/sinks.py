"""Publishing the star: CSV folders, a JDBC database, full refreshes and load checks.

Writes are distributed (one part file per task); nothing is gathered on the
driver except row counts. A full refresh replaces each target in a fixed
order, dimensions before the fact, so a rerun after a stop converges to the
same tables.
"""

from __future__ import annotations

import logging
import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)

JDBC_BATCH_SIZE = 500

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("rows_written", T.LongType()), T.StructField("skipped", T.BooleanType()),
])
SINK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("sink", T.StringType()),
    T.StructField("rows", T.LongType()),
])


# CSV folders

# Stands for a missing cell while a file is read; no cell of a table can hold it.
NO_CELL = "\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV folder with a header row; replaces earlier contents.

    Cells keep their white space. NULLs become empty fields, empty text a quoted empty field.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of ``write_csv`` back, every column as text."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", NO_CELL).option("emptyValue", "").csv(path))


def sink_csv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``out_dir/<name>`` and report the data rows read back."""
    counts = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        write_csv(df, path)
        counts.append((name, read_csv(spark, path).count()))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


# JDBC database

@dataclass(frozen=True)
class JdbcSettings:
    """Connection settings: user, password and database are required."""

    user: str | None = None
    password: str | None = None
    database: str | None = None
    host: str = "localhost"
    port: int = 5432
    driver: str = "org.postgresql.Driver"
    subprotocol: str = "postgresql"
    batch_size: int = JDBC_BATCH_SIZE

    def validate(self) -> None:
        missing = [n for n in ("user", "password", "database") if not getattr(self, n)]
        if missing:
            raise ValueError(f"missing database settings: {', '.join(missing)}")

    @property
    def url(self) -> str:
        return f"jdbc:{self.subprotocol}://{self.host}:{self.port}/{self.database}"

    def properties(self) -> dict[str, str]:
        return {"user": self.user or "", "password": self.password or "", "driver": self.driver,
                "batchsize": str(self.batch_size)}


def jdbc_count(spark: SparkSession, settings: JdbcSettings, table: str) -> int | None:
    """Rows of a database table, or None when it does not exist. Any other failure is raised."""
    try:
        query = f"(SELECT COUNT(*) AS n FROM {table}) counted"
        return int(spark.read.jdbc(settings.url, query, properties=settings.properties()).first()[0])
    except Exception as error:
        # Drivers name a missing table in their own words; PostgreSQL's SQL state for it is 42P01.
        if re.search(r"42P01|does not exist|doesn't exist|not found", str(error).split("\n")[0], re.IGNORECASE) and table in str(error):
            return None
        raise


def sink_jdbc(spark: SparkSession, df: DataFrame, table: str, settings: JdbcSettings) -> DataFrame:
    """Append ``df`` to a database table in batches; report the counts before and after."""
    settings.validate()
    before = jdbc_count(spark, settings, table) or 0
    appended = df.count()
    df.write.mode("append").option("batchsize", settings.batch_size).jdbc(
        settings.url, table, properties=settings.properties())
    after = jdbc_count(spark, settings, table)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_before", T.LongType()),
                           T.StructField("rows_appended", T.LongType()), T.StructField("rows_after", T.LongType())])
    return spark.createDataFrame([(table, before, appended, after)], schema)


# Full refresh targets

class ParquetTarget:
    """Star tables as Parquet folders under one directory."""

    name = "files"

    def __init__(self, directory: str):
        self.directory = directory

    def path(self, table: str) -> str:
        return os.path.join(self.directory, table)

    def replace(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def count(self, spark: SparkSession, table: str) -> int | None:
        try:
            return spark.read.parquet(self.path(table)).count()
        except AnalysisException:
            return None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


class JdbcTarget:
    """Star tables in a relational database: each load truncates (cascading) and inserts in batches."""

    name = "database"

    def __init__(self, settings: JdbcSettings):
        settings.validate()
        self.settings = settings

    def replace(self, table: str, df: DataFrame) -> None:
        (df.write.mode("overwrite").option("truncate", True).option("cascadeTruncate", True)
         .option("batchsize", self.settings.batch_size)
         .jdbc(self.settings.url, table, properties=self.settings.properties()))

    def count(self, spark: SparkSession, table: str) -> int | None:
        return jdbc_count(spark, self.settings, table)


def reload_star(spark: SparkSession, tables: dict[str, DataFrame], target, csv_copy: bool = True,
                csv_dir: str | None = None) -> DataFrame:
    """Idempotent full refresh in the given order: optional CSV copy, then replace the target.

    A table with no rows is skipped and its target keeps its old rows. Returns
    one manifest row per table: table_name, position, rows_written, skipped.
    """
    if csv_copy and csv_dir is None:
        raise ValueError("csv_copy needs csv_dir")
    manifest = []
    for position, (name, df) in enumerate(tables.items(), start=1):
        if df.isEmpty():
            log.warning("table %s has no rows; skipped, its target keeps its rows", name)
            manifest.append((name, position, 0, True))
            continue
        target.replace(name, df)
        if csv_copy:
            # Copy from the loaded table where the target can be read, so the input is computed once.
            source = target.read(spark, name) if hasattr(target, "read") else df
            write_csv(source, os.path.join(csv_dir, name))
        written = target.count(spark, name)
        log.info("loaded %s: %s rows", name, written)
        manifest.append((name, position, int(written or 0), False))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def sink_with_fallback(spark: SparkSession, tables: dict[str, DataFrame], database: JdbcSettings | None,
                       csv_dir: str) -> DataFrame:
    """Load every table into the database; if that fails at any point, write all tables as CSV instead.

    Returns (table_name, sink, rows) with the same sink for every table.
    """
    try:
        if database is None:
            raise ValueError("no database settings")
        loaded = reload_star(spark, tables, JdbcTarget(database), csv_copy=False)
        rows = {r["table_name"]: r["rows_written"] for r in loaded.collect()}
        result = [(name, "database", rows[name]) for name in tables]
    except Exception as error:  # any connection or load failure selects the CSV sink
        log.warning("database load failed (%s); writing CSV folders to %s", str(error).split("\n")[0], csv_dir)
        counts = {r["table_name"]: r["rows"] for r in sink_csv(spark, tables, csv_dir).collect()}
        result = [(name, "csv", counts[name]) for name in tables]
    return spark.createDataFrame(result, SINK_SCHEMA)


def verify_load(spark: SparkSession, manifest: DataFrame, target) -> DataFrame:
    """Compare each manifest table's rows_written with the loaded table's current row count."""
    loaded = [(r["table_name"], target.count(spark, r["table_name"]))
              for r in manifest.select("table_name").collect()]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("loaded_rows", T.LongType())])
    counts = spark.createDataFrame(loaded, schema)
    joined = manifest.select("table_name", F.col("rows_written").alias("expected_rows")).join(counts, "table_name", "left")
    return joined.select("table_name", "expected_rows", "loaded_rows",
                         F.coalesce(F.col("expected_rows") == F.col("loaded_rows"), F.lit(False)).alias("matches"))
