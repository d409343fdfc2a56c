"""Out-of-fold probabilities of treatment, on the given survey and on small tables made up for the test."""

import math
import os
from collections import Counter

import pytest

from wellmart.plans import prediction as P
from wellmart.plans.survey_jobs import predict_treatment, tech_survey

SCHEMA = "response_id long, source_file string, line_no long, timestamp string, family_history string, benefits string, treatment string, comments string"


def loss(pairs):
    return -sum(math.log(p if treated else 1 - p) for treated, p in pairs) / len(pairs)


def best_single_loss(rows, columns):
    """Loss of the best question alone when each answer gets its own share of treated responses."""
    losses = []
    for column in columns:
        n, yes = Counter(r[column] for r in rows), Counter(r[column] for r in rows if r["treated"])
        losses.append(-sum(math.log(share if r["treated"] else 1 - share) for r in rows for share in [yes[r[column]] / n[r[column]]]) / len(rows))
    return min(losses)


def test_no_worse_than_the_best_question_alone(spark):
    """The question alone is judged on what it learnt from, which flatters it by its number of answers over that of rows."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    survey = tech_survey(spark, base)
    found = {r.response_id: r for r in predict_treatment(spark, base).collect()}
    assert len(found) == survey.count()
    assert all(0 < r.probability < 1 for r in found.values())
    rows = [{**r.asDict(), "treated": found[r.response_id].treated} for r in survey.collect() if found[r.response_id].treated is not None]
    assert {r["treatment"].strip().lower() for r in rows if r["treated"]} == {"yes"}
    columns = [c for c in P.answer_columns(survey) if c not in ("treatment", *P.NO_PREDICTORS)]
    mine = loss([(r["treated"], found[r["response_id"]].probability) for r in rows])
    assert mine <= best_single_loss(rows, columns) + 0.02 + 50 / len(rows)


def test_strong_answers_are_learnt(spark):
    """Nine in ten of those with a family history are treated, and one in ten of the others."""
    table = [(i, "a.csv", i + 2, f"t{i}", "Yes" if i % 2 else "No", str(i % 7), "yes" if (i % 2 == 1) != (i // 2 % 10 == 0) else "no", None) for i in range(2000)]
    found = P.predict_treatment(spark.createDataFrame(table, SCHEMA)).collect()
    assert loss([(r.treated, r.probability) for r in found]) <= -(0.9 * math.log(0.9) + 0.1 * math.log(0.1)) + 0.02


def responses(count, treatment):
    return [(i, "a.csv", i + 2, f"t{i // 2}", "Yes" if i // 2 % 3 else None, "NA" if i % 4 else "", treatment(i), None) for i in range(count)]


def test_own_answer_has_no_influence(spark):
    """Rows 0 and 1, up to their answers to the question, are one submission exported twice."""
    rows = [(*r[:5], "x", *r[6:]) for r in responses(60, lambda i: " YES" if i // 2 % 3 else "no")]
    changed = [(*r[:6], "yes" if r[0] < 2 else r[6], r[7]) for r in rows]
    before, after = ({r.response_id: r for r in P.predict_treatment(spark.createDataFrame(t, SCHEMA)).collect()} for t in (rows, changed))
    assert not before[0].treated and after[0].treated
    for i in (0, 1):
        assert before[i].probability == pytest.approx(after[i].probability, abs=1e-12)
    assert any(before[i].probability != after[i].probability for i in before)


def test_few_or_no_known_answers(spark):
    unknown = P.predict_treatment(spark.createDataFrame(responses(4, lambda i: None if i else "maybe"), SCHEMA)).collect()
    assert [(r.treated, r.probability) for r in unknown] == [(None, None)] * 4
    assert P.predict_treatment(spark.createDataFrame([], SCHEMA)).collect() == []
    one = {r.response_id: r for r in P.predict_treatment(spark.createDataFrame(responses(6, lambda i: None if i else "Yes"), SCHEMA)).collect()}
    assert one[0].probability == pytest.approx(0.5)
    assert all(0 < r.probability < 1 for r in one.values())
