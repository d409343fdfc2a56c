"""Cleaning and parsing of raw survey cells.

Survey exports are CSV text. A cell is *missing* when it is null, empty, or one
of the missing-value tokens below; every other cell is kept verbatim. All the
rules here are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens of the CSV reader, compared exactly (case-sensitive, untrimmed).
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A decimal numeral: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent. Checked before casting, since a plain cast accepts
# forms such as '3d' and 'Infinity'.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space removed around cells: space, tab, line feed, carriage return, form feed, vertical tab.
EDGE_SPACE = " \t\n\r\f\u000b"
_MAX_DOUBLE = 1.7976931348623157e308


def missing_to_null(cell: Column) -> Column:
    """The cell, or NULL when it is empty or a missing-value token."""
    return F.when(cell.isin(*MISSING_TOKENS) | (cell == ""), F.lit(None).cast("string")).otherwise(cell)


def strip(cell: Column) -> Column:
    """Remove all surrounding white space (spaces, tabs, line breaks), not only spaces."""
    return F.trim(cell, F.lit(EDGE_SPACE))


def cells_digest(cells: list[Column]) -> Column:
    """A 256-bit digest of the cells' texts; only equal rows share it, and nulls equal nulls."""
    texts = [cell.cast("string") for cell in cells]
    # Each cell's length stands before it, so that no two different rows read alike.
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*marked).cast("binary"), 256))


def norm(cell: Column) -> Column:
    """Stripped and lower-cased text; nothing else is folded."""
    return F.lower(strip(cell))


def number(cell: Column) -> Column:
    """The finite DOUBLE value of a decimal numeral, else NULL."""
    return stripped_number(strip(cell))


def stripped_number(text: Column) -> Column:
    """As ``number`` for text already stripped of surrounding white space."""
    value = F.when(text.rlike(NUMERAL_PATTERN), text.try_cast("double"))
    return F.when(value.between(-_MAX_DOUBLE, _MAX_DOUBLE), value)


def truncate(value: Column) -> Column:
    """A DOUBLE truncated toward zero, kept as DOUBLE so that huge values cannot overflow."""
    return value - value % 1


def clean_columns(df, keep: tuple[str, ...]) -> list[Column]:
    """Select list that turns missing cells of every string column not in ``keep`` into NULL."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in keep or field.dataType.typeName() != "string":
            out.append(c)
        else:
            out.append(missing_to_null(c).alias(field.name))
    return out
