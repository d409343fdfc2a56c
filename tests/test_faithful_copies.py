"""Published copies hold what was published, and views what the tables hold now."""

from collections import Counter

from wellmart.sources import catalog, sinks


def test_csv_keeps_every_cell(spark, scratch):
    # Cells made up for the test: padded, empty, missing, quoted and multi-line.
    rows = [(" a ", None), ("", "x"), (None, ""), ('say "hi", then', "two\nlines"), ("\t", "back\\slash"), (" a ", None)]
    df = spark.createDataFrame(rows, "one string, two string")
    sinks.write_csv(df, scratch + "/table")
    back = sinks.read_csv(spark, scratch + "/table")
    assert back.columns == ["one", "two"]
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_views_follow_appends_and_overwrites(spark, scratch):
    path = scratch + "/growing"
    spark.range(4).write.parquet(path)
    catalog.register_table_views(spark, {"growing_table": path})
    assert spark.table("growing_table").count() == 4
    spark.range(3).write.mode("append").parquet(path)
    assert spark.table("growing_table").count() == 7
    spark.range(2).write.mode("overwrite").parquet(path)
    assert spark.table("growing_table").count() == 2
