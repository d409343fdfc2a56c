"""Acting on the survey checks: responses fit for the star, and quarantined ones with their reasons."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmart.operators.quality import AGE_RULE, HOURS_RULE, SurveySpec, submission_digest
from wellmart.session import materialize

# Reasons for quarantine beside a repeated submission: column and the rule that it breaks.
FLAGS = {"bad_age": AGE_RULE, "bad_hours": HOURS_RULE}
REASONS = ("repeat_of", *FLAGS)


def find_faults(survey: DataFrame, spec: SurveySpec) -> DataFrame:
    """The survey's rows with ``repeat_of``, ``bad_age``, ``bad_hours`` and ``accepted``.

    ``repeat_of`` is the smallest ``response_id`` that submitted the same answers,
    null for that response itself. A rule that the survey's checks do not include is never broken.
    """
    flags = {}
    for name, rule in FLAGS.items():
        applies = rule in spec.ranges and rule.column in survey.columns
        flags[name] = rule.broken(F.col(f"`{rule.column}`")) if applies else F.lit(False)
    # Every cell is cleaned and digested once; the groups and the rows then read the written table.
    rows = materialize(survey.withColumns({"_row": submission_digest(survey), **flags}), "digested-survey")
    repeated = (rows.groupBy("_row").agg(F.min("response_id").alias("_first"), F.count(F.lit(1)).alias("_k"))
                .where("_k > 1").drop("_k"))
    repeat_of = F.when(F.col("_first") != F.col("response_id"), F.col("_first"))
    found = rows.join(repeated, "_row", "left").withColumn("repeat_of", repeat_of)
    accepted = reduce(lambda fit, flag: fit & ~F.col(flag), FLAGS, F.col("repeat_of").isNull())
    return found.select(*[F.col(f"`{c}`") for c in survey.columns], *REASONS, accepted.alias("accepted"))


def quarantine_survey(survey: DataFrame, spec: SurveySpec, folder: str) -> DataFrame:
    """Part an export into two tables under a new ``folder``, in one pass; returns all rows with their reasons.

    ``accepted=true`` holds the rows fit for the star and ``accepted=false`` the
    others; together they are the whole export with its cells as they were read.
    """
    path, rows = os.path.join(folder, spec.dataset), find_faults(survey, spec)
    rows.write.partitionBy("accepted").parquet(path)
    return survey.sparkSession.read.schema(rows.schema).parquet(path)


def accepted_rows(parted: DataFrame) -> DataFrame:
    """The accepted rows of a parted export, in the export's own columns."""
    return parted.where("accepted").drop("accepted", *REASONS)
