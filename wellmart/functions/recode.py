"""Recoding rules: raw survey answers to the mart's categories and scores.

Every rule is a function from (already cleaned) cells to a native Spark column
expression. Where a rule has a word list, the list is a module constant and a
parameter, so callers can supply other rules. Rules are tried in the order
written and the first match wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellmart.functions.text import norm, number, strip, truncate

# Gender words, compared exactly after stripping and lower-casing.
MALE_WORDS = ("male", "m", "man", "masculino")
FEMALE_WORDS = ("female", "f", "woman", "femenino")

# Age bands: (inclusive upper bound of the whole age, label); below 18 is 'Under 18'.
AGE_BANDS = ((25, "18-25"), (35, "26-35"), (45, "36-45"), (55, "46-55"), (65, "56-65"))

# Company size labels and the substrings that select them, first match wins.
COMPANY_SIZE_RULES = (
    ("Micro (1-5)", ("1-5", "micro")),
    ("Small (6-25)", ("6-25", "small")),
    ("Medium (26-100)", ("26-100", "medium")),
    ("Large (100-500)", ("100-500",)),
    ("Enterprise (500-1000)", ("500-1000",)),
    ("Corporate (1000+)", ("1000+", "1000-", "corporate")),
)

# Exact-cell flag maps of the tech survey.
REMOTE_FLAG = (("In-Person", ("No", "0")), ("Remote", ("Yes", "1")))
TECH_FLAG = (("Non-Tech", ("No", "0")), ("Tech", ("Yes", "1")))

# Stress words, compared exactly after stripping and lower-casing.
STRESS_WORDS = (
    (1, ("lowest", "none", "no", "low")),
    (3, ("medium", "moderate", "mid")),
    (5, ("high", "highest", "extreme")),
)

# Productivity substrings, first match wins (so 'very high' scores 4).
PRODUCTIVITY_RULES = (
    (1, ("very low", "poor", "1")),
    (2, ("low", "2")),
    (3, ("medium", "moderate", "average", "3")),
    (4, ("high", "good", "4")),
    (5, ("very high", "excellent", "very good", "5")),
)

# Work-life balance substrings, first match wins (so 'very good' scores 4).
BALANCE_RULES = (
    (1, ("very poor", "very bad", "1")),
    (2, ("poor", "bad", "2")),
    (3, ("neutral", "average", "3")),
    (4, ("good", "well", "4")),
    (5, ("very good", "excellent", "very well", "5")),
)

# Answers that count as access to support, compared lower-cased but not stripped.
SUPPORT_WORDS = ("yes", "true", "1", "available", "offered")

# Weekly-hours bands: (inclusive upper bound, label); above the last is the top band.
HOURS_BANDS = (
    (35, "1. <=35h (Part-time)"),
    (40, "2. 36-40h (Normal)"),
    (45, "3. 41-45h (Extendido)"),
    (50, "4. 46-50h (Sobre tiempo)"),
)
HOURS_TOP_BAND = "5. >50h (Exceso)"
HOURS_UNKNOWN_BAND = "5. Sin datos"
# The documented variant names the two middle bands differently.
HOURS_BANDS_DOCUMENTED = (
    (35, "1. <=35h (Part-time)"),
    (40, "2. 36-40h (Full-time normal)"),
    (45, "3. 41-45h (Full-time más)"),
    (50, "4. 46-50h (Sobre tiempo)"),
)

DEFAULT_SCORE = 3
_TIME_OF_DAY = r"(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?"
# Accepted record-date layouts: (pattern, group of year, group of month, group of day).
# Where the year stands last the month comes first, unless the first number can only be a day.
DATE_LAYOUTS = (
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME_OF_DAY + "$", 1, 2, 3),
    (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})" + _TIME_OF_DAY + "$", 1, 2, 3),
    (r"^(1[3-9]|[2-9][0-9])/([0-9]{1,2})/([0-9]{4})" + _TIME_OF_DAY + "$", 3, 2, 1),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME_OF_DAY + "$", 3, 1, 2),
)


def gender(cell: Column, n: Column | None = None) -> Column:
    """'Male', 'Female' or 'Other' from free text (``n``: the cell already normalised)."""
    n = norm(cell) if n is None else n
    return F.when(n.isin(*MALE_WORDS), "Male").when(n.isin(*FEMALE_WORDS), "Female").otherwise("Other")


def age_band(cell: Column, value: Column | None = None) -> Column:
    """Age band of the whole age (truncated toward zero); 'Unknown' when not a number."""
    age = truncate(number(cell) if value is None else value)
    expr = F.when(age.isNull(), "Unknown").when(age < 18, "Under 18")
    for upper, label in AGE_BANDS:
        expr = expr.when(age <= upper, label)
    return expr.otherwise("65+")


def company_size(cell: Column, rules: Sequence = COMPANY_SIZE_RULES, n: Column | None = None) -> Column:
    """Size label by substring rules on the normalised text; 'Unknown' otherwise."""
    n = norm(cell) if n is None else n
    expr = None
    for label, parts in rules:
        cond = None
        for part in parts:
            hit = n.contains(part)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Unknown")


def flag_label(cell: Column, flag_map: Sequence) -> Column:
    """Map exact cell values to labels; 'Unknown' for anything else or a missing cell."""
    expr = None
    for label, values in flag_map:
        cond = cell.isin(*values)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Unknown")


def verbatim_or_unknown(cell: Column) -> Column:
    return F.coalesce(cell, F.lit("Unknown"))


def weekly_hours(cell: Column, value: Column | None = None) -> Column:
    """Whole weekly hours, rounded half away from zero; NULL outside the INT range or when unreadable."""
    rounded = F.round(number(cell) if value is None else value, 0)
    return F.when(rounded.between(-2147483648.0, 2147483647.0), rounded.cast("int"))


def clamp_score(value: Column) -> Column:
    """A number truncated toward zero and limited to 1..5, as INT."""
    return F.least(F.greatest(truncate(value), F.lit(1.0)), F.lit(5.0)).cast("int")


def stress_score(text: Column, words: Sequence = STRESS_WORDS, n: Column | None = None,
                 value: Column | None = None) -> Column:
    """Stress 1..5: exact words, else a clamped number, else 3.

    ``n`` and ``value`` may pass the text's normalised and numeric forms when
    they are already columns, so they are computed once per row.
    """
    n = norm(text) if n is None else n
    value = number(text) if value is None else value
    expr = F.when(text.isNull(), F.lit(DEFAULT_SCORE))
    for score, options in words:
        expr = expr.when(n.isin(*options), F.lit(score))
    return expr.when(value.isNotNull(), clamp_score(value)).otherwise(F.lit(DEFAULT_SCORE))


def ladder_score(text: Column, rules: Sequence, n: Column | None = None, value: Column | None = None) -> Column:
    """Score 1..5: a clamped number, else the first substring rule that matches, else 3."""
    n = norm(text) if n is None else n
    value = number(text) if value is None else value
    expr = F.when(text.isNull(), F.lit(DEFAULT_SCORE)).when(value.isNotNull(), clamp_score(value))
    for score, parts in rules:
        cond = None
        for part in parts:
            hit = n.contains(part)
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(DEFAULT_SCORE))


def productivity_score(text: Column, rules: Sequence = PRODUCTIVITY_RULES, n: Column | None = None,
                       value: Column | None = None) -> Column:
    return ladder_score(text, rules, n, value)


def balance_score(text: Column, rules: Sequence = BALANCE_RULES, n: Column | None = None,
                  value: Column | None = None) -> Column:
    return ladder_score(text, rules, n, value)


def wellbeing_index(stress: Column, balance: Column, productivity: Column) -> Column:
    """(6 - stress + balance + productivity) / 3 * 2, limited to [1, 10], 2 decimals."""
    raw = (F.lit(6) - stress + balance + productivity).cast("double") / 3 * 2
    return F.round(F.least(F.greatest(raw, F.lit(1.0)), F.lit(10.0)), 2)


def support_flag(cells: Sequence[Column], words: Sequence[str] = SUPPORT_WORDS) -> Column:
    """True when any cell, lower-cased but not stripped, is a yes-like word; never NULL."""
    expr = F.lit(False)
    for cell in cells:
        expr = expr | F.coalesce(F.lower(cell).isin(*words), F.lit(False))
    return expr


def pseudonym(position: Column, age_text: Column | None, salt: str = "") -> Column:
    """First 16 hex digits of SHA-256 over '<position>_<age text>' ('nan' for a missing age).

    Without an age column the position is used twice. The optional salt is
    prefixed to the hashed text; with the default empty salt the ids equal the
    published ones.
    """
    pos = position.cast("string")
    age = pos if age_text is None else F.coalesce(age_text, F.lit("nan"))
    text = F.concat(F.lit(salt), pos, F.lit("_"), age)
    return F.substring(F.sha2(text, 256), 1, 16)


def record_date(cell: Column, layouts: Sequence = DATE_LAYOUTS, stripped: Column | None = None) -> Column:
    """A real calendar DATE from one of the accepted layouts, else NULL; a time of day is dropped."""
    text = strip(cell) if stripped is None else stripped
    expr = None
    for pattern, y, m, d in layouts:
        iso = F.concat_ws(
            "-",
            F.regexp_extract(text, pattern, y),
            F.lpad(F.regexp_extract(text, pattern, m), 2, "0"),
            F.lpad(F.regexp_extract(text, pattern, d), 2, "0"),
        )
        parsed = F.try_to_date(iso, "yyyy-MM-dd")
        expr = F.when(text.rlike(pattern), parsed) if expr is None else expr.when(text.rlike(pattern), parsed)
    return expr


def hours_band(hours: Column, bands: Sequence = HOURS_BANDS, top: str = HOURS_TOP_BAND,
               unknown: str | None = HOURS_UNKNOWN_BAND) -> Column:
    """Weekly-hours band; NULL hours give the unknown band."""
    expr = F.when(hours.isNull(), F.lit(unknown))
    for upper, label in bands:
        expr = expr.when(hours <= upper, label)
    return expr.otherwise(top)
