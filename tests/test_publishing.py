"""Sinks and the full refresh: round trips, idempotent reloads, skips and the CSV fallback."""

import os

import pytest
from pyspark.sql import functions as F

from wellmart.plans.refresh import etl_full_refresh
from wellmart.sources import catalog, sinks
from wellmart.plans import kpis


def small_star(spark):
    time = spark.createDataFrame([(49, 2024, 1, 1, 1), (50, 2024, 2, 1, 1)], "time_id long, year int, month int, quarter int, half int")
    # A comment cell with a line break, quotes and a comma, made up for the test.
    work = spark.createDataFrame([(1, "Remote", 'says "hi",\nthen left', None, None, 40)],
                                 "work_id long, work_mode string, industry string, role string, company_size string, weekly_hours int")
    empty = spark.createDataFrame([], "support_id long, support_type string, available boolean")
    return {"dim_time": time, "dim_work": work, "dim_support": empty}


def test_csv_round_trip_keeps_rows_and_nulls(spark, scratch):
    tables = small_star(spark)
    manifest = {r["table_name"]: r["rows"] for r in sinks.sink_csv(spark, tables, scratch).collect()}
    assert manifest == {"dim_time": 2, "dim_work": 1, "dim_support": 0}
    back = sinks.read_csv(spark, os.path.join(scratch, "dim_work"))
    assert back.columns == tables["dim_work"].columns
    row = back.first()
    assert row["industry"] == 'says "hi",\nthen left' and row["role"] is None
    sinks.sink_csv(spark, tables, scratch)
    assert sinks.read_csv(spark, os.path.join(scratch, "dim_time")).count() == 2


def test_reload_is_idempotent_and_skips_empty_tables(spark, scratch):
    target = sinks.ParquetTarget(os.path.join(scratch, "star"))
    old = spark.createDataFrame([(9, "Old", True)], "support_id long, support_type string, available boolean")
    target.replace("dim_support", old)
    tables = small_star(spark)
    first = sinks.reload_star(spark, tables, target, csv_copy=True, csv_dir=os.path.join(scratch, "csv"))
    second = sinks.reload_star(spark, tables, target, csv_copy=True, csv_dir=os.path.join(scratch, "csv"))
    assert sorted(first.collect()) == sorted(second.collect())
    rows = {r["table_name"]: (r["position"], r["rows_written"], r["skipped"]) for r in second.collect()}
    assert rows == {"dim_time": (1, 2, False), "dim_work": (2, 1, False), "dim_support": (3, 0, True)}
    assert target.read(spark, "dim_time").count() == 2
    assert [r["support_type"] for r in target.read(spark, "dim_support").collect()] == ["Old"]
    checked = {r["table_name"]: r["matches"] for r in sinks.verify_load(spark, second, target).collect()}
    assert checked == {"dim_time": True, "dim_work": True, "dim_support": False}


def test_fallback_writes_every_table_as_csv(spark, scratch):
    settings = sinks.JdbcSettings(user="u", password="p", database="d", driver="org.example.MissingDriver")
    out = sinks.sink_with_fallback(spark, small_star(spark), settings, scratch)
    assert {r["sink"] for r in out.collect()} == {"csv"}
    assert sorted(os.listdir(scratch)) == ["dim_support", "dim_time", "dim_work"]


def test_database_settings_are_required(spark):
    with pytest.raises(ValueError):
        sinks.JdbcSettings(user="u", password=None, database="d").validate()
    with pytest.raises(ValueError):
        sinks.sink_jdbc(spark, spark.range(1), "t", sinks.JdbcSettings(user="u", password="p"))
    assert sinks.JdbcSettings(user="u", password="p", database="d").url == "jdbc:postgresql://localhost:5432/d"


def test_views_equal_the_dataframe_queries(spark, small_dir):
    paths = {n: os.path.join(small_dir, f"{n}.parquet") for n in ("mart_fact", "mart_work", "mart_demographics")}
    catalog.register_table_views(spark, paths)
    catalog.register_kpi_views(spark, "mart_fact", "mart_work", "mart_demographics")
    fact, work, demo = (spark.read.parquet(paths[n]) for n in ("mart_fact", "mart_work", "mart_demographics"))
    pairs = {"v_kpis_global": kpis.kpi_global(fact), "v_kpis_by_work_mode": kpis.kpi_by_work_mode(fact, work),
             "v_gender_gap": kpis.kpi_gender_gap(fact, work, demo)}
    for view, df in pairs.items():
        assert sorted(spark.table(view).collect()) == sorted(df.collect()), view


def test_full_refresh_twice_gives_the_same_tables(spark, small_dir, scratch):
    remote, tech = (os.path.join(small_dir, f"{n}.parquet") for n in ("remote_responses", "tech_responses"))
    first, report = etl_full_refresh(spark, remote, tech, os.path.join(scratch, "a"))
    second, _ = etl_full_refresh(spark, remote, tech, os.path.join(scratch, "b"))
    assert [tuple(r) for r in first.collect()] == [tuple(r) for r in second.collect()]
    names = [r["table_name"] for r in first.collect()]
    assert names == ["dim_time", "dim_work", "dim_demographics", "dim_support", "fact_wellbeing"]
    assert report.filter(F.col("dataset") == "ALL").count() == 1
    for name in names:
        a = sinks.read_csv(spark, os.path.join(scratch, "a", name))
        b = sinks.read_csv(spark, os.path.join(scratch, "b", name))
        assert sorted(a.collect()) == sorted(b.collect())


def test_full_refresh_of_an_empty_survey_writes_nothing(spark, small_dir, scratch):
    empty_dir = os.path.join(scratch, "empty.parquet")
    spark.read.parquet(os.path.join(small_dir, "remote_responses.parquet")).limit(0).write.parquet(empty_dir)
    written, _ = etl_full_refresh(spark, empty_dir, os.path.join(small_dir, "tech_responses.parquet"),
                                  os.path.join(scratch, "csv"))
    assert written.count() == 0 and not os.path.exists(os.path.join(scratch, "csv"))


def test_csv_reader_keeps_cells_verbatim(spark, scratch):
    # Made-up export lines: tokens, padded cells and a quoted multi-line comment.
    path = os.path.join(scratch, "tech.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('response_id,Gender,state,comments\n')
        handle.write('1, m ,NA,"line one\nline ""two"", end"\n')
        handle.write('2,None,,plain\n')
        handle.write('3,none, NA,\n')
    from wellmart.sources.surveys import scan_tech_survey
    rows = scan_tech_survey(spark, path, fmt="csv").orderBy("response_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, " m ", None, 'line one\nline "two", end'), (2, None, None, "plain"), (3, "none", " NA", None)]
    with pytest.raises(Exception):
        scan_tech_survey(spark, os.path.join(scratch, "absent.csv"), fmt="csv").count()


def test_star_tables_are_typed_and_commented(spark, scratch):
    created = catalog.create_star_tables(spark, os.path.join(scratch, "tables"))
    assert created == ["dim_time", "dim_work", "dim_demographics", "dim_support", "fact_wellbeing"]
    described = {r["col_name"]: (r["data_type"], r["comment"]) for r in spark.sql("DESCRIBE TABLE fact_wellbeing").collect()}
    assert described["wellbeing_index"][0] == "double" and "Pseudonym" in described["employee_id"][1]
    spark.createDataFrame([(49, 2024, 1, 1, 1)], "time_id long, year int, month int, quarter int, half int") \
        .write.insertInto("dim_time")
    assert spark.table("dim_time").count() == 1
    catalog.create_star_tables(spark, os.path.join(scratch, "tables2"))
    assert spark.table("dim_time").count() == 0
