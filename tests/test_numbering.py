"""Distributed positions and surrogate keys equal a global numbering, over any partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from wellmart.operators.numbering import number_first_appearance, with_position


def test_positions_over_many_ranges_match_a_global_row_number(spark):
    # Ids with gaps and a dense cluster, so ranges are uneven.
    ids = spark.range(0, 5000).select((F.col("id") * F.when(F.col("id") % 7 == 0, 1000).otherwise(3)).alias("rid"))
    ids = ids.dropDuplicates(["rid"])
    got = with_position(ids, "rid", "pos")
    expected = ids.withColumn("pos", F.row_number().over(Window.orderBy("rid")) - 1)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.agg(F.countDistinct("pos")).first()[0] == ids.count()


def test_first_appearance_numbering_treats_nulls_as_equal(spark):
    rows = [(5, "a", None), (1, "b", "x"), (3, "a", None), (2, None, None), (9, "b", "x"), (4, "A", None)]
    df = spark.createDataFrame(rows, "rid long, k1 string, k2 string")
    for partitions in (1, 2, 6):
        out = {(r["k1"], r["k2"]): r["id"] for r in number_first_appearance(
            df.repartition(partitions), ["k1", "k2"], "rid").collect()}
        assert out == {("b", "x"): 1, (None, None): 2, ("a", None): 3, ("A", None): 4}


def test_ties_get_different_positions_and_an_empty_table_none(spark):
    ties = spark.createDataFrame([(1,), (1,), (0,), (1,)], "k int")
    assert sorted((r["pos"], r["k"]) for r in with_position(ties, "k", "pos").collect()) == [(0, 0), (1, 1), (2, 1), (3, 1)]
    assert with_position(ties.limit(0), "k", "pos").count() == 0
