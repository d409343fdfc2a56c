"""Releasing wellbeing facts for outside use so that nobody can be singled out.

Each fact keeps as many attributes as enough persons share. Whether it does is the
same for all facts of one profile, so the levels are found for distinct persons and
profiles, and the facts are read once more only to be published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmart.functions.text import cells_digest
from wellmart.plans.statistics import ATTRIBUTE_SETS, SMALL_GROUP
from wellmart.session import materialize

# What is published of a fact beside the attributes: no ids, pseudonyms or dates.
MEASURES = ("stress", "balance", "productivity", "wellbeing_index", "has_support")


def release_levels(fact: DataFrame, work: DataFrame, demographics: DataFrame, sets: tuple = ATTRIBUTE_SETS,
                   small: int = SMALL_GROUP) -> DataFrame:
    """The level at which each profile (work_id, demographic_id) is released; profiles to be withheld are left out.

    From all attributes down to none, the profiles still open are grouped by the
    level's attributes, and groups of at least ``small`` persons are released.
    """
    people = fact.select("employee_id", "work_id", "demographic_id").distinct()
    described = people.join(demographics, "demographic_id").join(work, "work_id")
    attributes = [[c for attrs in sets[:level] for c in attrs] for level in range(len(sets) + 1)]
    keys = [(cells_digest([F.col(c) for c in attrs]) if attrs else F.lit(b"")).alias(f"group_{level}") for level, attrs in enumerate(attributes)]
    waiting, released = materialize(described.select(*people.columns, *keys), "people"), []
    for level in reversed(range(len(attributes))):
        key = f"group_{level}"
        large = waiting.groupBy(key).agg(F.count_distinct("employee_id").alias("persons")).where(F.col("persons") >= small)
        marked = materialize(waiting.join(large, key, "left").drop(key), f"level-{level}")
        released.append(marked.where("persons IS NOT NULL").select("work_id", "demographic_id", F.lit(level).alias("level")).distinct())
        waiting = marked.where("persons IS NULL").drop("persons")
    return reduce(DataFrame.unionByName, released)


def safe_facts(fact: DataFrame, work: DataFrame, demographics: DataFrame, sets: tuple = ATTRIBUTE_SETS, small: int = SMALL_GROUP) -> DataFrame:
    """Every fact that can be released, with its level, the attributes up to that level, and its measures."""
    levels = release_levels(fact, work, demographics, sets, small)
    profiles = levels.join(demographics, "demographic_id").join(work, "work_id")
    shown = [F.when(F.col("level") > place, F.col(c)).alias(c) for place, attrs in enumerate(sets) for c in attrs]
    described = profiles.select("work_id", "demographic_id", "level", *shown)
    return fact.join(described, ["work_id", "demographic_id"]).select("level", *[c for attrs in sets for c in attrs], *MEASURES)
