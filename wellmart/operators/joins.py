"""The star join. Spark broadcasts a dimension below its byte limit and splits skewed keys above it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def star_join(fact: DataFrame, work: DataFrame, demographics: DataFrame) -> DataFrame:
    """Inner equi-join of facts to their work and demographic rows; orphans drop out.

    Output: all fact columns, then the work attributes, then the demographic attributes.
    """
    work_attrs = [c for c in work.columns if c != "work_id"]
    demo_attrs = [c for c in demographics.columns if c != "demographic_id"]
    joined = fact.join(work, "work_id").join(demographics, "demographic_id")
    return joined.select(*fact.columns, *work_attrs, *demo_attrs)
