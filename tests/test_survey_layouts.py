"""Both survey layouts, worked out by hand: derived columns, measure sources, checks, keys and the star join. All answers are made up."""

import datetime
import os

import pytest

from wellmart.operators import quality as Q
from wellmart.operators.conform import conform_survey, measure_texts
from wellmart.operators.joins import star_join
from wellmart.sources.surveys import clean_survey, extract_surveys


@pytest.fixture(scope="module")
def tech(spark):
    rows = [(1, "2014-08-27 11:29:31", "37", "Female", "Canada", None, "Yes", "Often", "6-25", "No", "Yes", "Yes", "No"),
            (2, "unknown", "44", "M", "United States", "IL", "No", "Rarely", "More than 1000", "0", "0", "Don't know", "No"),
            (3, None, None, None, None, "NA", None, "0", None, "1", "1", "no", "yes"),
            (4, "8/27/2014 9:05", "17", "x", "France", "", "NaN", "High", "100-500", "yes", "TRUE", None, None)]
    return clean_survey(spark.createDataFrame(rows, "response_id long, timestamp string, Age string, Gender string, Country string, state string, treatment string, "
                                                    "work_interfere string, no_employees string, remote_work string, tech_company string, benefits string, seek_help string"))


@pytest.fixture(scope="module")
def remote(spark):
    rows = [(1, "Remote ", "IT", "Full-time", "Europe", "High", "4", "Good", "Burnout", "yes"), (2, "NA", None, "", "N/A", "0", "0", "0", "None", " yes"),
            (3, "Hybrid", "it", "part time", "europe", "0.0", "very low", None, "0", "available")]
    return clean_survey(spark.createDataFrame(rows, "response_id long, Work_Location string, Industry string, Employment_Status string, Region string, Stress_Level string, "
                                                    "Productivity string, Work_Life_Balance string, Mental_Health_Condition string, Access_to_Mental_Health_Resources string"))


def by_id(df, *columns):
    return {r.response_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_tech_layout(tech):
    out = conform_survey(tech)
    assert by_id(out, "work_mode", "industry", "role", "company_size", "weekly_hours") == {
        1: ("In-Person", "Tech", "Unknown", "Small (6-25)", None), 2: ("In-Person", "Non-Tech", "Unknown", "Unknown", None),
        3: ("Remote", "Tech", "Unknown", "Unknown", None), 4: ("Unknown", "Unknown", "Unknown", "Large (100-500)", None)}
    assert by_id(out, "gender", "age_band", "region", "country") == {
        1: ("Female", "36-45", "Unknown", "Canada"), 2: ("Male", "36-45", "IL", "United States"), 3: ("Other", "Unknown", "Unknown", "Unknown"),
        4: ("Other", "Under 18", "Unknown", "France")}
    # Balance is read from the company size: '6-25' holds a 2, 'More than 1000' and '100-500' a 1.
    assert by_id(out, "stress", "balance", "productivity", "satisfaction", "has_support") == {
        1: (3, 2, 3, 3, True), 2: (3, 1, 3, 3, False), 3: (1, 3, 3, 3, True), 4: (5, 1, 3, 3, False)}
    assert by_id(out, "record_date") == {1: (datetime.date(2014, 8, 27),), 2: (None,), 3: (None,), 4: (datetime.date(2014, 8, 27),)}


def test_remote_layout(remote):
    out = conform_survey(remote, with_pseudonym=False)
    assert by_id(out, "work_mode", "industry", "role", "region", "country") == {
        1: ("Remote ", "IT", "Full-time", "Europe", "Unknown"), 2: ("Unknown", "Unknown", "Unknown", "Unknown", "Unknown"),
        3: ("Hybrid", "it", "part time", "europe", "Unknown")}
    assert by_id(out, "stress", "balance", "productivity", "satisfaction", "has_support") == {
        1: (5, 4, 4, 3, True), 2: (3, 3, 1, 3, False), 3: (3, 3, 1, 3, True)}


def test_a_numeric_zero_gives_way_to_the_fallback(spark, remote, tech):
    texts = lambda df: by_id(df.select("response_id", *[c.alias(n) for n, c in measure_texts(df).items()]), "stress_text", "balance_text", "productivity_text", "satisfaction_text")
    assert texts(remote) == {1: ("High", "Good", "4", "Burnout"), 2: (None, None, "0", None), 3: (None, None, "very low", None)}
    assert texts(tech)[3] == ("0", None, None, None) and texts(tech)[1] == ("Often", "6-25", None, "Yes")
    both = spark.createDataFrame([(1, "0", "Often"), (2, "00.0", "High"), (3, None, "High"), (4, "2", "High")], "response_id long, Stress_Level string, work_interfere string")
    assert by_id(both.select("response_id", measure_texts(both)["stress_text"].alias("t")), "t") == {1: ("Often",), 2: ("High",), 3: (None,), 4: ("2",)}


def test_pseudonyms_follow_the_order_of_ids(spark):
    # The first 16 digits of the SHA-256 of '0_32' and '1_nan'.
    survey = spark.createDataFrame([(9, None), (4, "32")], "response_id long, Age string")
    assert by_id(conform_survey(survey), "employee_id") == {4: ("3998b224ba0821f8",), 9: ("ce5fe88858aeed35",)}


def test_star_join_drops_orphans_and_keeps_repeats(spark):
    fact = spark.createDataFrame([(1, 1, 3), (1, 1, 3), (1, 9, 4), (9, 1, 5), (2, None, 6)], "work_id long, demographic_id long, stress int")
    work = spark.createDataFrame([(1, "Remote"), (2, "Hybrid")], "work_id long, work_mode string")
    people = spark.createDataFrame([(1, "Male")], "demographic_id long, gender string")
    joined = star_join(fact, work, people)
    assert joined.columns == ["work_id", "demographic_id", "stress", "work_mode", "gender"]
    assert [tuple(r) for r in joined.collect()] == [(1, 1, 3, "Remote", "Male")] * 2


def test_extraction_counts_and_absent_exports(spark, remote, tech, scratch):
    paths = [os.path.join(scratch, name) for name in ("remote", "tech")]
    remote.write.parquet(paths[0])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        extract_surveys(spark, *paths)
    tech.write.parquet(paths[1])
    surveys, manifest = extract_surveys(spark, *paths)
    assert list(surveys) == ["remote", "tech"]
    assert sorted(tuple(r) for r in manifest.select("dataset", "rows", "columns").collect()) == [("remote", 3, 9), ("tech", 4, 12), ("total", 7, None)]


def test_shape_and_report(spark, remote, tech):
    shape = {spec.dataset: tuple(Q.check_shape(df, spec).first())[1:] for df, spec in ((remote, Q.REMOTE_SPEC), (tech.limit(0), Q.TECH_SPEC))}
    assert shape == {"remote": (3, 9, True, False), "tech": (0, 12, False, False)}
    suites = {"remote": Q.validate_survey(remote, Q.REMOTE_SPEC), "tech": Q.validate_survey(tech, Q.TECH_SPEC)}
    report = {(r.dataset, r.check_name): (r.passed, r.passed_checks, r.total_checks) for r in Q.validation_report(suites).collect()}
    # The remote table has too few columns and neither ages nor genders nor hours; of the tech ages 17 is out of range.
    assert report == {
        ("remote", "has_rows"): (True, 1, 1), ("remote", "min_columns"): (False, 0, 1), ("remote", "no_exact_duplicates"): (True, 1, 1),
        ("remote", "populated_Work_Location"): (True, 1, 1), ("remote", "populated_Mental_Health_Condition"): (True, 1, 1), ("remote", "ALL"): (False, 4, 5),
        ("tech", "has_rows"): (True, 1, 1), ("tech", "min_columns"): (False, 0, 1), ("tech", "no_exact_duplicates"): (True, 1, 1),
        ("tech", "populated_Gender"): (True, 1, 1), ("tech", "age_in_range"): (False, 0, 1), ("tech", "ALL"): (False, 3, 5), ("ALL", "ALL"): (False, 7, 10)}
