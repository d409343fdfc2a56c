"""Catalog objects: typed star tables with comments, and the KPI views for ad-hoc SQL.

The views are SQL text over table names, so they read the tables' current
contents at query time. Their rounding is the same exact half-up rule as the
DataFrame queries in ``wellmart.plans.kpis``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Star DDL: table, comment, columns (name, type, comment).
STAR_TABLES = (
    ("dim_time", "Month dimension", (
        ("time_id", "BIGINT", "(year - 2020) * 12 + month"), ("year", "INT", "Calendar year"),
        ("month", "INT", "Month 1-12"), ("quarter", "INT", "Quarter 1-4"), ("half", "INT", "Half 1-2"))),
    ("dim_work", "Work profile dimension", (
        ("work_id", "BIGINT", "Surrogate key in order of first appearance"), ("work_mode", "STRING", "Remote, Hybrid, In-Person, ..."),
        ("industry", "STRING", "Industry as answered"), ("role", "STRING", "Employment status or job title"),
        ("company_size", "STRING", "Company size label"), ("weekly_hours", "INT", "Whole weekly hours"))),
    ("dim_demographics", "Demographic dimension", (
        ("demographic_id", "BIGINT", "Surrogate key in order of first appearance"), ("gender", "STRING", "Male, Female or Other"),
        ("age_band", "STRING", "Age band"), ("region", "STRING", "Region or state"), ("country", "STRING", "Country"))),
    ("dim_support", "Mental-health support dimension", (
        ("support_id", "BIGINT", "Support key"), ("support_type", "STRING", "Kind of support"),
        ("available", "BOOLEAN", "Whether the support is offered"))),
    ("fact_wellbeing", "One row per wellbeing observation", (
        ("employee_id", "STRING", "Pseudonym of the respondent, 16 hex digits"), ("work_id", "BIGINT", "Key into dim_work"),
        ("demographic_id", "BIGINT", "Key into dim_demographics"), ("time_id", "BIGINT", "Key into dim_time"),
        ("support_id", "BIGINT", "Key into dim_support"), ("stress", "INT", "Stress 1-5"),
        ("balance", "INT", "Work-life balance 1-5"), ("productivity", "INT", "Productivity 1-5"),
        ("wellbeing_index", "DOUBLE", "(6 - stress + balance + productivity) / 3 * 2, on a scale of 1 to 10"),
        ("has_support", "BOOLEAN", "Any access to mental-health support"), ("satisfaction", "INT", "Satisfaction 1-5"),
        ("recorded_on", "DATE", "Day recorded"))),
)


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_star_tables(spark: SparkSession, location: str, database: str | None = None, tables: tuple = STAR_TABLES) -> list[str]:
    """Drop and recreate the typed Parquet tables of the star, with table and column comments.

    Columnar tables do not enforce keys or CHECK constraints; the star audits
    in ``wellmart.operators.audits`` report those rules instead.
    """
    prefix = f"{database}." if database else ""
    created = []
    for table, comment, columns in tables:
        name = prefix + table
        cols = ", ".join(f"{c} {t} COMMENT {_lit(doc)}" for c, t, doc in columns)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet COMMENT {_lit(comment)} "
                  f"LOCATION {_lit(location.rstrip('/') + '/' + table)}")
        created.append(name)
    return created


def load_star_tables(spark: SparkSession, tables: dict[str, DataFrame], location: str, database: str | None = None) -> list[str]:
    """Drop and recreate star tables with the columns and types of ``tables``, and fill them.

    Every row goes in, repeated and faulty ones included. ``location`` must be a
    new folder, since dropping a table leaves its files. Columns without a comment in ``STAR_TABLES`` get none.
    """
    comments = {table: (comment, {c: doc for c, _, doc in columns}) for table, comment, columns in STAR_TABLES}
    declared = []
    for table, df in tables.items():
        comment, of_column = comments.get(table, ("", {}))
        declared.append((table, comment, tuple((f"`{f.name}`", f.dataType.simpleString(), of_column.get(f.name, "")) for f in df.schema)))
    created = create_star_tables(spark, location, database, tuple(declared))
    for name, df in zip(created, tables.values()):
        df.write.insertInto(name)
    return created


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of catalog tables: position, type, comments, rows and filled cells.

    Types and comments come from the catalog; each table is read once for its counts.
    """
    parts = []
    for name in names:
        table, columns = spark.catalog.getTable(name), spark.catalog.listColumns(name)
        counts = spark.table(name).agg(F.count(F.lit(1)).alias("row_count"),
                                       *[F.count(F.col(f"`{c.name}`")).alias(f"filled_{i}") for i, c in enumerate(columns)])
        rows = [F.struct(F.lit(table.name).alias("table_name"), F.lit(c.name).alias("column_name"), F.lit(i + 1).alias("position"),
                         F.lit(c.dataType).alias("data_type"), F.col("row_count"), F.col(f"filled_{i}").alias("filled"),
                         F.lit(table.description).cast("string").alias("table_comment"), F.lit(c.description).cast("string").alias("column_comment"))
                for i, c in enumerate(columns)]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def _avg(s: str, n: str, unit: int = 1) -> str:
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) AS BIGINT) * ((2 * abs({s}) * 100 + {n} * {unit}) "
            f"DIV (2 * {n} * {unit})) AS DOUBLE) / 100 END")


def _pct(k: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN CAST((2 * {k} * 1000 + {n}) DIV (2 * {n}) AS DOUBLE) / 10 END"


_W = "CAST(round(wellbeing_index * 100, 0) AS BIGINT)"
_MEASURES = {
    "avg_wellbeing": _avg(f"sum({_W})", "count(wellbeing_index)", 100),
    "avg_stress": _avg("sum(stress)", "count(stress)"),
    "avg_balance": _avg("sum(balance)", "count(balance)"),
    "avg_productivity": _avg("sum(productivity)", "count(productivity)"),
    "high_stress_pct": _pct("count_if(stress >= 4)", "count(*)"),
    "support_pct": _pct("count_if(has_support)", "count(*)"),
    "sustained_productivity_pct": _pct("count_if(productivity >= 4)", "count(*)"),
}


def _select(names) -> str:
    return ", ".join(f"{_MEASURES[n]} AS {n}" for n in names)


def kpi_view_sql(fact: str, work: str, demographics: str) -> dict[str, str]:
    """SQL text of the three KPI views over the named star tables."""
    fw = f"{fact} f JOIN {work} w ON f.work_id = w.work_id"
    return {
        "v_kpis_global": (f"SELECT {_select(['avg_wellbeing', 'high_stress_pct', 'support_pct', 'sustained_productivity_pct'])}, "
                          f"count(*) AS n FROM {fact}"),
        "v_kpis_by_work_mode": (
            f"SELECT w.work_mode, count(*) AS n, "
            f"{_select(['avg_wellbeing', 'avg_stress', 'avg_balance', 'avg_productivity', 'high_stress_pct', 'sustained_productivity_pct'])} "
            f"FROM {fw} GROUP BY w.work_mode"),
        "v_gender_gap": (
            f"SELECT w.work_mode, d.gender, count(*) AS n, {_select(['avg_wellbeing', 'avg_stress'])} "
            f"FROM {fw} JOIN {demographics} d ON f.demographic_id = d.demographic_id "
            f"WHERE d.gender IN ('Male', 'Female') GROUP BY w.work_mode, d.gender"),
    }


def register_kpi_views(spark: SparkSession, fact: str = "fact_wellbeing", work: str = "dim_work",
                       demographics: str = "dim_demographics") -> DataFrame:
    """Register the KPI views by name and report how many rows a full select on each returns."""
    counts = []
    for view, sql in kpi_view_sql(fact, work, demographics).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {sql}")
        counts.append(spark.table(view).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(view).alias("view_name"), F.col("rows").cast("bigint")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def register_table_views(spark: SparkSession, paths: dict[str, str]) -> None:
    """Expose Parquet folders as temporary views that read the files at query time."""
    for name, path in paths.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path}`")
