"""Bringing a star left by faulty loads back to the schema's rules.

Dimension rows that were loaded twice under different ids become one, facts
loaded repeatedly become one, and facts that break a rule are set apart with the
names of the columns at fault. The rules are those that the audits count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmart.operators.audits import FOREIGN_KEYS, NULLABLE, RANGES
from wellmart.operators.facts import Star
from wellmart.operators.lookups import attach_exact_key
from wellmart.session import materialize

# Dimensions whose doubled rows merge: table and id. The month and support dimensions are fixed lists.
DOUBLED = (("dim_work", "work_id"), ("dim_demographics", "demographic_id"))


def merge_doubled_rows(dim: DataFrame, id_col: str) -> DataFrame:
    """One row per distinct attributes (nulls equal, text exact), under the smallest id."""
    attrs = [c for c in dim.columns if c != id_col]
    return dim.groupBy(*attrs).agg(F.min(id_col).alias(id_col)).select(*dim.columns)


def kept_ids(dim: DataFrame, merged: DataFrame, id_col: str) -> DataFrame:
    """For every id of ``dim`` (old_id), the id under which ``merged`` holds its attributes (kept_id)."""
    attrs = [c for c in dim.columns if c != id_col]
    rows = dim.select(F.col(id_col).alias("old_id"), *attrs).where("old_id IS NOT NULL")
    found = attach_exact_key(rows, merged, attrs, id_col)
    return found.groupBy("old_id").agg(F.min(id_col).alias("kept_id"))


def check_facts(fact: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct fact, with merged ids, ``copies`` and ``broken``.

    ``ids`` holds, per key column of the fact, its dimension's ids as old_id and
    kept_id. ``broken`` names the columns that break a rule, in order of their
    names, or is null. Copies are counted map-side, so a fact loaded very often costs no more.
    """
    rows, faults = fact, {}
    for column, known in ids.items():
        kept = f"_kept_{column}"
        rows = rows.join(known.select(F.col("old_id").alias(column), F.col("kept_id").alias(kept)), column, "left")
        faults[column] = F.col(kept).isNull()
    for column, low, high in RANGES["fact"]:
        faults[column] = ~F.coalesce(F.col(column).between(low, high), F.lit(column in NULLABLE["fact"]))
    broken = F.nullif(F.concat_ws(",", *[F.when(faults[c], F.lit(c)) for c in sorted(faults)]), F.lit(""))
    merged = [F.coalesce(f"_kept_{c}", c).alias(c) if c in ids else F.col(c) for c in fact.columns]
    return (rows.select(*merged, broken.alias("broken")).groupBy(*fact.columns, "broken")
            .agg(F.count(F.lit(1)).alias("copies")).select(*fact.columns, "copies", "broken"))


def repair_star(spark: SparkSession, star: Star, folder: str) -> tuple[Star, DataFrame]:
    """Write the repaired star to a new ``folder``; returns it and the checked facts it came from.

    The folder gets the merged dimensions, ``fact_wellbeing`` with every fact that keeps the
    rules once, and ``quarantine`` with the others, their copies and what is broken.
    Repairing the result again changes nothing.
    """
    tables, ids = star.tables(), {}
    for table, id_col in DOUBLED:
        merge_doubled_rows(tables[table], id_col).write.parquet(os.path.join(folder, table))
        merged = spark.read.parquet(os.path.join(folder, table))
        ids[id_col] = kept_ids(tables[table], merged, id_col)
        tables[table] = merged
    for column, role, id_col in FOREIGN_KEYS:
        if column not in ids:
            ids[column] = tables[f"dim_{role}"].select(F.col(id_col).alias("old_id"), F.col(id_col).alias("kept_id")).distinct()
    checked = materialize(check_facts(star.fact_wellbeing, ids), "checked-facts")
    outputs = {"fact_wellbeing": checked.where("broken IS NULL").select(*star.fact_wellbeing.columns),
               "quarantine": checked.where("broken IS NOT NULL")}
    for table, df in outputs.items():
        df.write.parquet(os.path.join(folder, table))
    tables["fact_wellbeing"] = spark.read.parquet(os.path.join(folder, "fact_wellbeing"))
    return Star(**tables), checked
