"""Recoding rules on hand-made cells, including the odd ones."""

import datetime

from pyspark.sql import functions as F

from tests.rules import evaluate
from wellmart.functions import recode as R
from wellmart.functions.text import missing_to_null, number


def test_gender_ignores_case_and_surrounding_white_space_only(spark):
    cells = {"mAn": "Male", "\nF ": "Female", "femenino\t": "Female", "wo man": "Other", "male.": "Other", "agender": "Other",
             "  ": "Other", None: "Other", "\x0bMASCULINO": "Male"}
    assert evaluate(spark, R.gender, list(cells)) == list(cells.values())


def test_age_band_edges(spark):
    cells = {"17.9": "Under 18", "18": "18-25", "25": "18-25", "26": "26-35", "35.0": "26-35", "36": "36-45", "45": "36-45",
             "46": "46-55", "55": "46-55", "56": "56-65", "65": "56-65", "66": "65+", "7e1": "65+", "-3": "Under 18",
             "forty": "Unknown", "4 0": "Unknown", None: "Unknown"}
    assert evaluate(spark, R.age_band, list(cells)) == list(cells.values())


def test_company_size_substring_rules(spark):
    cells = ["100-500", "26-100", "1000+", "1001-5000", "1000-5000", "More than 1000", "Large", " Small ",
             "1-5", "500-1000", "micro", None]
    assert evaluate(spark, R.company_size, cells) == [
        "Large (100-500)", "Medium (26-100)", "Corporate (1000+)", "Micro (1-5)", "Corporate (1000+)",
        "Unknown", "Unknown", "Small (6-25)", "Micro (1-5)", "Enterprise (500-1000)", "Micro (1-5)", "Unknown"]


def test_stress_scores_clip_numbers_and_default_other_words(spark):
    cells = {"2": 2, "2.9": 2, "4.01": 4, "77": 5, "-40": 1, "LOW": 1, "medium": 3, "high": 5, "Sometimes": 3, None: 3}
    assert evaluate(spark, R.stress_score, list(cells)) == list(cells.values())


def test_productivity_scores_clip_numbers_and_search_words(spark):
    cells = {"2": 2, "3.7": 3, "12": 5, "EXCELLENT": 5, "about average": 3, "very low indeed": 1, "No Change": 3, None: 3}
    assert evaluate(spark, R.productivity_score, list(cells)) == list(cells.values())


def test_balance_scores(spark):
    cells = ["Very Good", "Poor", "Very Poor", "6-25", "26-100", "neutral", "well", "excellent", None, "x"]
    assert evaluate(spark, R.balance_score, cells) == [4, 2, 1, 2, 1, 3, 4, 5, 3, 3]


def test_wellbeing_index_examples(spark):
    df = spark.createDataFrame([(1, 5, 5), (3, 3, 3), (5, 1, 1), (3, 4, 3), (2, 3, 3)], "s int, b int, p int")
    out = [r[0] for r in df.select(R.wellbeing_index(F.col("s"), F.col("b"), F.col("p"))).collect()]
    assert out == [10.0, 6.0, 2.0, 6.67, 6.67]


def test_support_flag_is_lowercased_not_stripped(spark):
    cells = ["YES", "TRUE", "offered", "1", " yes", "1.0", "Yes ", "Not sure", None]
    assert evaluate(spark, lambda c: R.support_flag([c]), cells) == [True, True, True, True, False, False, False,
                                                                      False, False]


def test_pseudonym_examples(spark):
    df = spark.createDataFrame([(0, "32"), (1, None)], "p long, age string")
    out = [r[0] for r in df.select(R.pseudonym(F.col("p"), F.col("age"))).collect()]
    assert out == ["3998b224ba0821f8", "ce5fe88858aeed35"]
    assert [r[0] for r in spark.range(1).select(F.substring(F.sha2(F.lit("test"), 256), 1, 16)).collect()] == [
        "9f86d081884c7d65"]


def test_record_dates(spark):
    assert evaluate(spark, R.record_date, ["2024-01-05 99:99", "2024-01-05 24:00", "2024-01-05 23:60"]) == [None] * 3
    cells = ["2024-03-05", "2024/03/05", "3/5/2024", "03/05/2024 10:11:12", "2024-03-05T10:11", "tbd",
             "2024-13-45", "31/12/2024", "unknown", None, " 2024-02-29 ", "2023-02-29", "1/5/2024", "2024-3-5", "2024/3/5 7:05",
             "13/1/2024", "12/11/2024", "13/13/2024", "32/1/2024", "2024-3/5", "1/5/24", "2024-13-05"]
    d = datetime.date
    assert evaluate(spark, R.record_date, cells) == [
        d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 5), None, None, d(2024, 12, 31), None, None,
        d(2024, 2, 29), None, d(2024, 1, 5), d(2024, 3, 5), d(2024, 3, 5), d(2024, 1, 13), d(2024, 12, 11),
        None, None, None, None, None]


def test_weekly_hours(spark):
    cells = ["40", "37.5", " 40 ", "1e2", "0", "120", "-5", "abc", None, "1e12", "-2.5"]
    assert evaluate(spark, R.weekly_hours, cells) == [40, 38, 40, 100, 0, 120, -5, None, None, None, -3]


def test_numbers_and_missing_tokens(spark):
    cells = ["3", "+3", ".5", "5.", "1e3", "3d", "Infinity", "NaN", "1_0", "0x10", "", " 7 "]
    assert evaluate(spark, number, cells) == [3.0, 3.0, 0.5, 5.0, 1000.0, None, None, None, None, None, None, 7.0]
    tokens = ["NA", "N/A", "n/a", "None", "null", "NaN", "", " NA", "none", "x"]
    assert evaluate(spark, missing_to_null, tokens) == [None] * 7 + [" NA", "none", "x"]


def test_hours_bands(spark):
    from pyspark.sql import types as T
    cells = [None, 35, 36, 40, 45, 50, 51, 0, -5]
    assert evaluate(spark, R.hours_band, cells, T.IntegerType()) == [
        "5. Sin datos", "1. <=35h (Part-time)", "2. 36-40h (Normal)", "2. 36-40h (Normal)",
        "3. 41-45h (Extendido)", "4. 46-50h (Sobre tiempo)", "5. >50h (Exceso)", "1. <=35h (Part-time)",
        "1. <=35h (Part-time)"]
