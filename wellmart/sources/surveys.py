"""Reading the two survey exports.

Exports are CSV files with a header row. Every answer column is read as text,
missing-value tokens become NULL and every other cell stays verbatim (white
space, case and Unicode included). The tech survey's free-text comments may
span lines, so it is read with multi-line quoting. The same cleaning applies to
exports already converted to Parquet.
"""

from __future__ import annotations

import os
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmart.functions.text import clean_columns

# Export bookkeeping columns, passed through unchanged and never counted as answers.
EXPORT_COLUMNS = ("response_id", "source_file", "line_no", "received_at")

# Answer columns the remote-work survey is expected to have.
REMOTE_EXPECTED = (
    "Employment_Status", "Work_Location", "Mental_Health_Condition", "Stress_Level",
    "Productivity", "Work_Life_Balance", "Access_to_Mental_Health_Resources", "Age",
    "Gender", "Years_of_Experience", "Industry", "Company_Size", "Hours_Worked_Per_Week",
)

# Answer columns the tech-industry survey is expected to have.
TECH_EXPECTED = (
    "Age", "Gender", "Country", "state", "self_employed", "family_history", "treatment",
    "work_interfere", "no_employees", "remote_work", "tech_company", "benefits",
    "care_options", "wellness_program", "seek_help", "anonymity", "leave",
    "mental_health_consequence", "phys_health_consequence", "coworkers", "supervisor",
    "mental_health_interview", "phys_health_interview", "mental_vs_physical",
    "obs_consequence", "comments",
)

# Column order of the remote export.
REMOTE_COLUMNS = (
    "Work_Location", "Industry", "Employment_Status", "Company_Size", "Hours_Worked_Per_Week",
    "Age", "Gender", "Region", "Stress_Level", "Productivity", "Work_Life_Balance",
    "Mental_Health_Condition", "Access_to_Mental_Health_Resources", "Years_of_Experience",
    "job_title", "Date",
)

# Column order of the tech export.
TECH_COLUMNS = (
    "timestamp", "Age", "Gender", "Country", "state", "self_employed", "family_history",
    "treatment", "work_interfere", "no_employees", "remote_work", "tech_company", "benefits",
    "care_options", "wellness_program", "seek_help", "anonymity", "leave",
    "mental_health_consequence", "phys_health_consequence", "coworkers", "supervisor",
    "mental_health_interview", "phys_health_interview", "mental_vs_physical",
    "obs_consequence", "comments",
)

_EXPORT_TYPES = {"response_id": "bigint", "line_no": "bigint", "received_at": "timestamp"}


def clean_survey(raw: DataFrame) -> DataFrame:
    """Turn missing cells of every answer column into NULL; export columns pass through."""
    return raw.select(*clean_columns(raw, keep=EXPORT_COLUMNS))


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Files of a CSV export, grouped by their first line; no more of a file is read."""
    groups: dict[str, list[str]] = {}
    for file in sorted(unquote(file) for file in spark.read.text(path).inputFiles()):
        first = spark.read.text(file).first()
        groups.setdefault(first.value if first else "", []).append(file)
    return [groups[header] for header in sorted(groups)]


def read_survey_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV export with header rows, every column as text, then clean it.

    Columns go by their names: files may have them in different orders, and a
    column that a file lacks is NULL there. Export bookkeeping columns, when
    present, are cast to their types. A missing path fails with Spark's
    path-not-found error before anything is read.
    """
    groups = files_by_header(spark, path)
    parts = [read_same_header(spark, files, multi_line) for files in (groups if len(groups) > 1 else [path])]
    raw = reduce(lambda one, two: one.unionByName(two, allowMissingColumns=True), parts)
    typed = [F.col(f"`{c}`").cast(_EXPORT_TYPES[c]).alias(c) if c in _EXPORT_TYPES else F.col(f"`{c}`")
             for c in raw.columns]
    return clean_survey(raw.select(*typed))


def read_same_header(spark: SparkSession, files: str | list[str], multi_line: bool) -> DataFrame:
    """Read CSV files that share one header row, every column as text."""
    options = {"header": True, "multiLine": multi_line, "escape": '"'}
    one = files if isinstance(files, str) else files[0]
    header = spark.read.options(**options).csv(one).columns
    schema = T.StructType([T.StructField(name, T.StringType(), True) for name in header])
    return (spark.read.schema(schema).options(**options).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", None).option("emptyValue", "")
            .csv(files))


def read_survey(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read and clean a survey export stored as CSV or Parquet."""
    if fmt == "csv":
        return read_survey_csv(spark, path, multi_line=multi_line)
    return clean_survey(spark.read.format(fmt).load(path))


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table under a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def scan_remote_survey(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The remote-work survey export, cleaned."""
    return read_survey(spark, path, fmt=fmt)


def scan_tech_survey(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The tech-industry survey export, cleaned; multi-line comments stay whole."""
    return read_survey(spark, path, fmt=fmt, multi_line=True)


def answer_columns(df: DataFrame) -> list[str]:
    """Columns of an export other than its bookkeeping columns."""
    return [c for c in df.columns if c not in EXPORT_COLUMNS]


def extract_surveys(spark: SparkSession, remote_path: str, tech_path: str, fmt: str = "parquet"):
    """Both surveys as a named pair plus a manifest of row and column counts.

    Either export being absent fails the call before anything is returned. The
    manifest has one row per dataset and a 'total' row.
    """
    surveys = {
        "remote": scan_remote_survey(spark, remote_path, fmt=fmt),
        "tech": scan_tech_survey(spark, tech_path, fmt=fmt),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(len(answer_columns(df))).cast("int").alias("columns"))
        for name, df in surveys.items()
    ]
    per_dataset = parts[0].unionByName(parts[1])
    total = per_dataset.agg(F.sum("rows").alias("rows")).select(
        F.lit("total").alias("dataset"), F.col("rows").cast("bigint").alias("rows"),
        F.lit(None).cast("int").alias("columns"))
    return surveys, per_dataset.unionByName(total)
