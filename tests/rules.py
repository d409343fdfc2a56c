"""Evaluate column rules on small inputs built by a test."""

from pyspark.sql import types as T


def evaluate(spark, rule, values, input_type=T.StringType()):
    """Apply ``rule`` (Column -> Column) to each value; returns the outputs in input order."""
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("x", input_type)])
    df = spark.createDataFrame(list(enumerate(values)), schema)
    rows = df.select("i", rule(df["x"]).alias("y")).orderBy("i").collect()
    return [r["y"] for r in rows]
