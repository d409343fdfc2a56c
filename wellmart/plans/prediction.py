"""How well answers about the workplace foretell whether someone sought treatment.

A penalised logistic regression on the common answers to every question.
Responses are dealt into folds, and each gets its probability from a model of the
other folds, so none is ever predicted from its own answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmart.functions.text import cells_digest, norm
from wellmart.session import materialize
from wellmart.sources.surveys import answer_columns

# Models fitted, each without one part of the responses.
FOLDS = 5

# Columns that do not describe the workplace or the person: when it was sent, and remarks in free text.
NO_PREDICTORS = ("timestamp", "comments")

# An answer has an effect of its own if at least one response in this many gives it, so a question has at most as many effects.
ONE_IN = 50

# Standard deviation expected of the effects, in log odds. Some twenty questions add up, so each alone moves little.
SPREAD = 0.2

# Newton steps of a fit, and the least distance of a probability from 0 and 1.
STEPS, MARGIN = 6, 1e-9


def common_answers(rows: DataFrame, questions: list[str]) -> list[tuple[str, str | None]]:
    """Pairs of question and answer that at least one row in ``ONE_IN`` holds; a missing answer is one too."""
    cells = rows.select(F.explode(F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in questions])).alias("c"))
    counts = cells.groupBy("c.question", "c.answer").agg(F.count(F.lit(1)).alias("n"))
    common = counts.where(F.col("n") * ONE_IN >= rows.count()).collect()
    return sorted(((r.question, r.answer) for r in common), key=lambda pair: (pair[0], pair[1] or ""))


def predict_treatment(survey: DataFrame, target: str = "treatment") -> DataFrame:
    """An out-of-fold probability of ``treated`` for every response: response_id, treated, probability.

    ``treated`` is the yes or no of the target column and null for anything else;
    such responses are predicted but never learnt from. Repeats of a submission
    (equal but for response_id and line_no) share a fold, and the fold does not
    depend on the target. Without any known answer no probability is given.
    """
    questions = [c for c in answer_columns(survey) if c not in (target, *NO_PREDICTORS)]
    submission = [F.col(c) for c in survey.columns if c not in ("response_id", "line_no", target)]
    fold = F.pmod(F.xxhash64(cells_digest(submission)), F.lit(FOLDS)).cast("int")
    answer = norm(F.col(target))
    effects = [F.col(q).eqNullSafe(a).cast("double") for q, a in common_answers(survey, questions)] or [F.lit(0.0)]
    rows = materialize(survey.select("response_id", F.when(answer == "yes", True).when(answer == "no", False).alias("treated"), fold.alias("fold"),
                                     array_to_vector(F.array(*effects)).alias("features")), "coded-answers")
    known = {r.fold: r.n for r in rows.where("treated IS NOT NULL").groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not known:
        return rows.select("response_id", "treated", F.lit(None).cast("double").alias("probability"))

    learnt = rows.where("treated IS NOT NULL").select("fold", "features", F.col("treated").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    # A yes and a no without any answers, each of half a weight, keep a model of few or one-sided responses moderate.
    nothing = array_to_vector(F.array_repeat(F.lit(0.0), len(effects)))
    prior = rows.sparkSession.range(0, 2, 1, 1).select(F.lit(None).cast("int").alias("fold"), nothing.alias("features"),
                                                       F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight"))
    learnt = learnt.unionByName(prior)

    def predicted(fold: int) -> DataFrame:
        others = sum(n for f, n in known.items() if f != fold) + 1
        # The fit divides its errors by the total weight, about a quarter for each response; so does the penalty.
        model = GeneralizedLinearRegression(family="binomial", link="logit", weightCol="weight", maxIter=STEPS, regParam=4 / SPREAD ** 2 / others)
        return model.fit(learnt.where(~F.col("fold").eqNullSafe(fold))).transform(rows.where(F.col("fold") == fold))

    scored = reduce(DataFrame.unionByName, map(predicted, range(FOLDS)))
    return scored.select("response_id", "treated", F.least(F.greatest("prediction", F.lit(MARGIN)), F.lit(1 - MARGIN)).alias("probability"))
