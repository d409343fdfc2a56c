"""Dense positions and surrogate keys without a global sort into one task.

Rows are range-partitioned by the ordering columns, sorted within partitions
and written once together with their place in their partition. Adding the
number of rows in the partitions before gives the position. The same plan runs
at every size; only one count per partition meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellmart.functions.text import cells_digest
from wellmart.session import materialize

# monotonically_increasing_id() keeps the partition number above this many bits of row number.
_ROW_BITS = 33


def with_position(df: DataFrame, order_by: str | list[str | Column], out_col: str,
                  row_by_row: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Add ``out_col``: the 0-based rank of the row by the ordering columns.

    Rows that tie on all ordering columns get different, adjacent positions,
    fixed when the table is written. An empty input gives an empty result.
    The input runs twice, once to find the ranges and once to be written, so
    pass a stored table or a cheap projection, with only the columns needed.
    Costly projections go into ``row_by_row``, which is applied once to the rows in
    their ranges and must keep every row.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    place, part = "_place", "_part"
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = row_by_row(ordered).withColumn(place, F.monotonically_increasing_id())
    stored = materialize(placed, "numbered")
    # A bit mask would need a literal beyond an int; subtracting the partition's first id gives the row number.
    split = (stored.withColumn(part, F.shiftright(place, _ROW_BITS).cast("int"))
             .withColumn(place, F.col(place) - F.shiftleft(F.shiftright(place, _ROW_BITS), _ROW_BITS)))
    counts = split.groupBy(part).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the written table, whatever the number of rows.
    return (split.join(F.broadcast(offsets), part)
            .withColumn(out_col, F.col(place) + F.col("_offset"))
            .drop(place, part, "_offset"))


def number_first_appearance(df: DataFrame, attrs: list[str], order_col: str, id_col: str = "id",
                            known: DataFrame | None = None, start: int = 0) -> DataFrame:
    """Distinct ``attrs`` tuples numbered from ``start`` + 1 in order of their first ``order_col``.

    Nulls compare equal and text compares exactly. The grouping combines
    map-side, so a tuple held by a large share of rows costs no more than others.
    Tuples that ``known`` already holds are left out.
    """
    first, digest = "_first_seen", cells_digest([F.col(a) for a in attrs]).alias("_attributes")
    tuples = df.groupBy(*attrs).agg(F.min(order_col).alias(first))
    if known is not None:
        tuples = tuples.select("*", digest).join(known.select(digest), "_attributes", "left_anti").drop("_attributes")
    numbered = with_position(materialize(tuples, "distinct-tuples"), first, id_col)
    return numbered.select(*attrs, (F.col(id_col) + start + 1).cast("bigint").alias(id_col))
