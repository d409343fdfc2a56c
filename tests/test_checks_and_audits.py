"""Quality checks and star audits count planted faults exactly."""

from pyspark.sql import functions as F

from wellmart.operators import audits as A
from wellmart.operators import quality as Q


def survey(spark):
    # Made-up export lines: a repeated submission, ages and hours at and beyond the limits.
    rows = [
        (1, "f1", 2, "Remote", "32", "40", "Male", None),
        (2, "f1", 3, "Remote", "32", "40", "Male", None),
        (3, "f1", 4, None, "17", "0", "F", None),
        (4, "f2", 2, "Hybrid", "80", "80", None, None),
        (5, "f2", 3, "Hybrid", "thirty", "80.5", "M", None),
        (6, "f2", 4, "Hybrid", None, None, "M", None),
    ]
    return spark.createDataFrame(rows, "response_id long, source_file string, line_no long, Work_Location string, "
                                       "Age string, Hours_Worked_Per_Week string, Gender string, "
                                       "Mental_Health_Condition string")


def test_planted_survey_faults(spark):
    df = survey(spark)
    dup = Q.check_duplicates(df, Q.REMOTE_SPEC).first()
    assert (dup["rows"], dup["duplicate_rows"], dup["passed"]) == (6, 1, False)
    ranges = {r["column_name"]: (r["checked"], r["violations"]) for r in Q.check_ranges(df, Q.REMOTE_SPEC).collect()}
    assert ranges == {"Age": (5, 2), "Hours_Worked_Per_Week": (5, 2)}
    populated = {r["column_name"]: (r["non_missing"], r["passed"])
                 for r in Q.check_populated(df, Q.REMOTE_SPEC).collect()}
    assert populated == {"Work_Location": (5, True), "Mental_Health_Condition": (0, False), "Age": (5, True),
                         "Gender": (5, True)}
    suite = [(r["position"], r["check_name"]) for r in Q.validate_survey(df, Q.REMOTE_SPEC).orderBy("position").collect()]
    assert [n for _, n in suite] == ["has_rows", "min_columns", "no_exact_duplicates", "populated_Work_Location",
                                     "populated_Mental_Health_Condition", "populated_Age", "populated_Gender",
                                     "age_in_range", "hours_in_range"]
    assert [p for p, _ in suite] == list(range(1, 10))


def test_absent_columns_leave_checks_out(spark):
    df = survey(spark).drop("Hours_Worked_Per_Week", "Mental_Health_Condition")
    names = [r["check_name"] for r in Q.validate_survey(df, Q.REMOTE_SPEC).collect()]
    assert "hours_in_range" not in names and "populated_Mental_Health_Condition" not in names
    present = {r["column_name"]: r["present"] for r in Q.check_required_columns(spark, df, Q.REMOTE_SPEC).collect()}
    assert present["Hours_Worked_Per_Week"] is False and present["Age"] is True


def test_planted_star_faults(spark):
    time = spark.createDataFrame([(49, 2024, 1, 1, 1), (50, 2024, 13, 5, 1)], "time_id long, year int, month int, quarter int, half int")
    support = spark.createDataFrame([(1, "EAP", True), (1, "EAP", True), (5, None, False)],
                                    "support_id long, support_type string, available boolean")
    work = spark.createDataFrame([(1, "Remote", "x", "r", None, 40), (2, "Remote", "x", "r", None, 40)],
                                 "work_id long, work_mode string, industry string, role string, company_size string, weekly_hours int")
    demo = spark.createDataFrame([(1, "Male", "18-25", "Europe", "Unknown")],
                                 "demographic_id long, gender string, age_band string, region string, country string")
    fact = spark.createDataFrame(
        [("a" * 16, 1, 1, 49, 1, 6, 3, 3, 6.0, True, None, None),
         ("b" * 16, 3, 0, 49, 7, 3, 3, 3, 6.0, True, None, None),
         ("c" * 16, 3, 1, None, 7, 3, 3, 3, 6.0, True, 9, None)],
        "employee_id string, work_id long, demographic_id long, time_id long, support_id long, stress int, "
        "balance int, productivity int, wellbeing_index double, has_support boolean, satisfaction int, recorded_on date")
    tables = {"mart_time": time, "mart_work": work, "mart_demographics": demo, "mart_support": support, "mart_fact": fact}
    rc = {(r["table_name"], r["rule"], r["column_name"]): r["violations"]
          for r in A.audit_row_constraints(tables).collect()}
    assert rc[("mart_time", "range", "month")] == 1 and rc[("mart_time", "range", "quarter")] == 1
    assert rc[("mart_fact", "range", "stress")] == 1 and rc[("mart_fact", "range", "satisfaction")] == 1
    assert rc[("mart_fact", "not_null", "time_id")] == 1 and rc[("mart_support", "not_null", "support_type")] == 1
    keys = {(r["table_name"], r["key_columns"]): (r["repeated_keys"], r["extra_rows"])
            for r in A.audit_unique_keys({k: v for k, v in tables.items() if k != "mart_fact"}).collect()}
    assert keys[("mart_support", "support_id")] == (1, 1)
    assert keys[("mart_support", "support_type,available")] == (1, 1)
    assert keys[("mart_work", "work_mode,industry,role,company_size,weekly_hours")] == (0, 0)
    fks = {r["column_name"]: (r["orphan_rows"], r["orphan_keys"]) for r in A.audit_foreign_keys(tables).collect()}
    assert fks == {"work_id": (2, 1), "demographic_id": (1, 1), "time_id": (0, 0), "support_id": (2, 1)}
    assert A.audit_foreign_keys(tables).filter(F.col("orphan_rows") < 0).count() == 0
