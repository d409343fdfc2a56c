"""Drift, revisions, thresholds, weights and safe publication against direct calculations, on small tables made up for the tests."""

import datetime
import math
import random

import numpy as np
import pytest
from wellmart.plans import export_changes


def test_drift_counts_new_spellings_and_shifts(spark):
    rows = [("a", "Remote", "x"), ("a", "Remote", None), ("b", "remote", None), ("b", "Remote", "x"), ("b", None, "x"), ("b", "Remote", "x"), ("c", "Hybrid", "y")]
    survey = spark.createDataFrame([(i, i, *r, f"day {i}") for i, r in enumerate(rows)], "response_id long, line_no long, source_file string, Place string, Other string, Date string")
    out = {(r.source_file, r.column_name): (r.n, r.missing, r.new_answers, r.drift) for r in export_changes.survey_drift(survey).collect()}
    # Place: file a has Remote only; of the four rows of b half are Remote; c shares nothing with either.
    assert out == {("a", "Place"): (2, 0, 1, None), ("a", "Other"): (2, 1, 1, None), ("b", "Place"): (4, 1, 1, 0.5), ("b", "Other"): (4, 1, 0, 0.25),
                   ("c", "Place"): (1, 0, 1, 1.0), ("c", "Other"): (1, 0, 1, 1.0)}


def test_months_settle_when_later_arrivals_change_nothing(spark):
    time = datetime.datetime
    # Stress 5 gives an index of 4.67, stress 1 one of 7.33. The last January row arrives late and changes nothing.
    rows = [(1, time(2024, 1, 31, 23, 59), "5", "2024-01-05"), (2, time(2024, 2, 1), "1", "2024-01-06"), (3, time(2024, 4, 2), "5", "2024-01-07"),
            (4, time(2024, 5, 2), "1", "2024-01-07"), (5, time(2024, 5, 2), "5", "2024-01-07"), (6, time(2024, 3, 2), "1", None)]
    survey = spark.createDataFrame(rows, "response_id long, received_at timestamp, Stress_Level string, Date string")
    out = {(r.month and r.month.month, r.arrival_month.month): (r.new_rows, r.n, r.avg_wellbeing, r.high_stress_pct, r.settled) for r in export_changes.kpi_revisions(survey).collect()}
    assert out == {(1, 1): (1, 1, 4.67, 100.0, False), (1, 2): (1, 2, 6.0, 50.0, False), (1, 4): (1, 3, 5.56, 66.7, False),
                   (1, 5): (2, 5, 5.73, 60.0, True), (None, 3): (1, 1, 7.33, 0.0, True)}
