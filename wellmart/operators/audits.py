"""Audits of a loaded star: the schema rules that columnar storage does not enforce.

* row constraints: NOT NULL, range CHECKs and text lengths, one fused aggregate per table;
* unique keys: repeated primary and natural keys, where a key holding a NULL never clashes;
* foreign keys: fact rows whose key has no dimension row, found with an anti-join
  of the fact's distinct key values (with their row counts) against the dimension ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Table roles of a star and the names the roles go by.
ROLE_OF = {
    "mart_time": "time", "dim_time": "time",
    "mart_work": "work", "dim_work": "work",
    "mart_demographics": "demographics", "dim_demographics": "demographics",
    "mart_support": "support", "dim_support": "support",
    "mart_fact": "fact", "fact_wellbeing": "fact",
}

# Nullable columns per role; every other column is NOT NULL.
NULLABLE = {
    "work": ("industry", "role", "company_size", "weekly_hours"),
    "demographics": ("region", "country"),
    "fact": ("satisfaction", "recorded_on"),
}

# Range CHECKs per role: (column, low, high), inclusive.
RANGES = {
    "time": (("month", 1, 12), ("quarter", 1, 4), ("half", 1, 2)),
    "fact": (("stress", 1, 5), ("balance", 1, 5), ("productivity", 1, 5), ("satisfaction", 1, 5)),
}

# Text lengths per role: (column, characters).
LENGTHS = {
    "work": (("work_mode", 20), ("industry", 100), ("role", 100), ("company_size", 32)),
    "demographics": (("gender", 20), ("age_band", 20), ("region", 50), ("country", 50)),
    "support": (("support_type", 50),),
    "fact": (("employee_id", 64),),
}

# Primary key and natural key per dimension role.
KEYS = {
    "time": (("time_id",), ("year", "month")),
    "work": (("work_id",), ("work_mode", "industry", "role", "company_size", "weekly_hours")),
    "demographics": (("demographic_id",), ("gender", "age_band", "region", "country")),
    "support": (("support_id",), ("support_type", "available")),
}

# Fact foreign keys: (fact column, dimension role, dimension id column).
FOREIGN_KEYS = (
    ("work_id", "work", "work_id"),
    ("demographic_id", "demographics", "demographic_id"),
    ("time_id", "time", "time_id"),
    ("support_id", "support", "support_id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _by_role(tables: dict[str, DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    return {ROLE_OF[name]: (name, df) for name, df in tables.items() if name in ROLE_OF}


def audit_row_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, column_name, violations) for every rule of every table, zeros included."""
    parts = []
    for name, df in tables.items():
        role = ROLE_OF[name]
        rules = []
        for c in df.columns:
            if c not in NULLABLE.get(role, ()):
                rules.append(("not_null", c, F.col(c).isNull()))
        for c, low, high in RANGES.get(role, ()):
            rules.append(("range", c, F.col(c).isNotNull() & ~F.col(c).between(low, high)))
        for c, limit in LENGTHS.get(role, ()):
            rules.append(("length", c, F.col(c).isNotNull() & (F.length(F.col(c)) > limit)))
        counts = df.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(rules)])
        body = ", ".join(f"'{rule}', '{c}', CAST(v{i} AS BIGINT)" for i, (rule, c, _) in enumerate(rules))
        long = counts.select(F.expr(f"stack({len(rules)}, {body}) AS (rule, column_name, violations)"))
        parts.append(long.select(F.lit(name).alias("table_name"), "rule", "column_name", "violations"))
    return _union(parts)


def audit_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, repeated_keys, extra_rows) for each primary and natural key."""
    parts = []
    for role, (name, df) in _by_role(tables).items():
        for key in KEYS.get(role, ()):
            considered = df.dropna(subset=list(key))
            groups = considered.groupBy(*key).agg(F.count(F.lit(1)).alias("_k"))
            summary = groups.agg(F.count_if(F.col("_k") > 1).alias("repeated_keys"),
                                 (F.coalesce(F.sum("_k"), F.lit(0)) - F.count(F.lit(1))).alias("extra_rows"))
            parts.append(summary.select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                                        F.col("repeated_keys").cast("bigint"), F.col("extra_rows").cast("bigint")))
    return _union(parts)


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(column_name, orphan_rows, orphan_keys) for each fact key."""
    roles = _by_role(tables)
    _, fact = roles["fact"]
    parts = []
    for column, role, id_col in FOREIGN_KEYS:
        _, dim = roles[role]
        keys = fact.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
        ids = dim.select(F.col(id_col).alias(column)).filter(F.col(column).isNotNull()).distinct()
        orphans = keys.join(ids, column, "left_anti")
        summary = orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                              F.count(F.lit(1)).cast("bigint").alias("orphan_keys"))
        parts.append(summary.select(F.lit(column).alias("column_name"), "orphan_rows", "orphan_keys"))
    return _union(parts)
