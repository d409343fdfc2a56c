"""Merging exports into a star, repairing it, setting responses apart and filling catalog tables, on small tables made up for the tests."""

import os
from collections import Counter

import pytest

from wellmart.operators import quality
from wellmart.operators.quarantine import accepted_rows, quarantine_survey
from wellmart.sources import catalog
from wellmart.sources.surveys import clean_survey

FACT = ("employee_id string, work_id long, demographic_id long, time_id long, support_id long, stress int, balance int, productivity int, "
        "wellbeing_index double, has_support boolean, satisfaction int, recorded_on date")
EXPORT = "response_id long, Work_Location string, Industry string, Employment_Status string, Hours_Worked_Per_Week string, Age string, Gender string, Region string, Date string"


def fact(employee, work, people, time=49, support=5, stress=3, satisfaction=None):
    return (employee, work, people, time, support, stress, 3, 3, 6.0, False, satisfaction, None)


def export(spark, rows):
    return clean_survey(spark.createDataFrame(rows, EXPORT))


def test_quarantined_and_accepted_rows_are_the_whole_export(spark, scratch):
    # Made-up submissions: 2 and 4 repeat 1 but for their own ids, 3 has other white space.
    rows = [(4, 9, "30", "40", "x"), (1, 2, "30", "40", "x"), (2, 3, "30", "40", "x"), (3, 4, "30 ", "40", "x"), (5, 5, None, None, None),
            (6, 6, "17", "80", "x"), (7, 7, "old", "81", "NA"), (8, 8, "80", "0", "x"), (9, 9, "80.5", "0.5", "x")]
    survey = clean_survey(spark.createDataFrame(rows, "response_id long, line_no long, Age string, Hours_Worked_Per_Week string, Gender string"))
    parted = quarantine_survey(survey, quality.REMOTE_SPEC, scratch)
    found = {r.response_id: (r.repeat_of, r.bad_age, r.bad_hours, r.accepted) for r in parted.collect()}
    assert found == {1: (None, False, False, True), 2: (1, False, False, False), 4: (1, False, False, False), 3: (None, False, False, True),
                     5: (None, False, False, True), 6: (None, True, False, False), 7: (None, True, True, False), 8: (None, False, True, False),
                     9: (None, True, False, False)}
    assert sorted(r.response_id for r in accepted_rows(parted).collect()) == [1, 3, 5]
    assert accepted_rows(parted).columns == survey.columns
    assert Counter(parted.select(survey.columns).collect()) == Counter(survey.collect())
    broken = {r.column_name: r.violations for r in quality.check_ranges(survey, quality.REMOTE_SPEC).collect()}
    assert broken == {"Age": 3, "Hours_Worked_Per_Week": 2}
    assert quality.check_duplicates(survey, quality.REMOTE_SPEC).first().duplicate_rows == 2


def test_the_tech_survey_has_no_hours_rule(spark, scratch):
    survey = spark.createDataFrame([(1, 1, "30", "500")], "response_id long, line_no long, Age string, Hours_Worked_Per_Week string")
    assert quarantine_survey(survey, quality.TECH_SPEC, scratch).first().accepted
