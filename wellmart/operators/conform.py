"""Recode a cleaned survey into the conformed layout, once, from which dimensions and facts are built.

Source columns are chosen by the table's schema, not per row, and names match
exactly (case counts), so one builder serves both survey layouts. Everything
is a single projection of native expressions; only the pseudonym, which needs
each row's position in the survey, adds a ranking pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellmart.functions import recode as R
from wellmart.functions.text import number, strip, stripped_number
from wellmart.operators.numbering import with_position

# Source column preference per recoded value: first present column wins.
WORK_MODE_SOURCES = ("Work_Location", "remote_work")
INDUSTRY_SOURCES = ("Industry", "tech_company")
ROLE_SOURCES = ("Employment_Status", "job_title")
COMPANY_SIZE_SOURCES = ("Company_Size", "no_employees")
DATE_SOURCES = ("timestamp", "Date")
SUPPORT_SOURCES = ("Access_to_Mental_Health_Resources", "benefits", "care_options",
                   "wellness_program", "seek_help")

# Measure text: (preferred column, fallback column or None). The fallback replaces
# the preferred cell when that cell is a number equal to 0, or when the table
# lacks the preferred column.
MEASURE_SOURCES = {
    "stress_text": ("Stress_Level", "work_interfere"),
    "balance_text": ("Work_Life_Balance", "no_employees"),
    "productivity_text": ("Productivity", None),
    "satisfaction_text": ("Mental_Health_Condition", "treatment"),
}

CONFORMED_COLUMNS = (
    "response_id", "work_mode", "industry", "role", "company_size", "weekly_hours", "gender",
    "age_band", "region", "country", "stress", "balance", "productivity", "wellbeing_index",
    "has_support", "satisfaction", "employee_id", "record_date",
)


def _col(df: DataFrame, name: str) -> Column | None:
    return F.col(f"`{name}`") if name in df.columns else None


def _first_present(df: DataFrame, names) -> Column | None:
    for name in names:
        if name in df.columns:
            return F.col(f"`{name}`")
    return None


def work_mode(df: DataFrame) -> Column:
    if "Work_Location" in df.columns:
        return R.verbatim_or_unknown(F.col("Work_Location"))
    if "remote_work" in df.columns:
        return R.flag_label(F.col("remote_work"), R.REMOTE_FLAG)
    return F.lit("Unknown")


def industry(df: DataFrame) -> Column:
    if "Industry" in df.columns:
        return R.verbatim_or_unknown(F.col("Industry"))
    if "tech_company" in df.columns:
        return R.flag_label(F.col("tech_company"), R.TECH_FLAG)
    return F.lit("Unknown")


def role(df: DataFrame) -> Column:
    source = _first_present(df, ROLE_SOURCES)
    return F.lit("Unknown") if source is None else R.verbatim_or_unknown(source)


def geography(df: DataFrame) -> tuple[Column, Column]:
    """(region, country): country and state for the tech layout, else Region alone."""
    unknown = F.lit("Unknown")
    if "Country" in df.columns:
        state = _col(df, "state")
        region = unknown if state is None else R.verbatim_or_unknown(state)
        return region, R.verbatim_or_unknown(F.col("Country"))
    source = _col(df, "Region")
    return (unknown if source is None else R.verbatim_or_unknown(source)), unknown


def measure_text(df: DataFrame, preferred: str, fallback: str | None) -> Column:
    """The raw text a score is computed from, with the fallback on a numeric 0 or an absent column."""
    second = _col(df, fallback) if fallback else None
    second = F.lit(None).cast("string") if second is None else second
    first = _col(df, preferred)
    if first is None:
        return second
    if fallback is None:
        return first
    return F.when(number(first) == 0, second).otherwise(first)


def measure_texts(df: DataFrame) -> dict[str, Column]:
    return {name: measure_text(df, a, b) for name, (a, b) in MEASURE_SOURCES.items()}


def has_support(df: DataFrame) -> Column:
    cells = [F.col(f"`{c}`") for c in SUPPORT_SOURCES if c in df.columns]
    return R.support_flag(cells)


def record_date(df: DataFrame) -> Column:
    source = _first_present(df, DATE_SOURCES)
    return F.lit(None).cast("date") if source is None else R.record_date(source)


# Cells the rules read more than once per row, by helper key: each is stripped,
# normalised and parsed as a number once, in its own projection.
def _rule_cells(df: DataFrame) -> dict[str, Column]:
    cells = {k: F.col(f"_{k}") for k in MEASURE_SOURCES}
    for key, names in (("gender", ("Gender",)), ("age", ("Age",)), ("size", COMPANY_SIZE_SOURCES),
                       ("hours", ("Hours_Worked_Per_Week",)), ("date", DATE_SOURCES)):
        source = _first_present(df, names)
        if source is not None:
            cells[key] = source
    return cells


def prepare(survey: DataFrame) -> DataFrame:
    """The survey with helper columns: measure texts and the stripped, normalised and numeric cells."""
    texts = measure_texts(survey)
    staged = survey.select("*", *[c.alias(f"_{k}") for k, c in texts.items()])
    cells = _rule_cells(survey)
    staged = staged.select("*", *[strip(c).alias(f"_s_{k}") for k, c in cells.items()])
    return staged.select("*", *[F.lower(F.col(f"_s_{k}")).alias(f"_n_{k}") for k in cells],
                         *[stripped_number(F.col(f"_s_{k}")).alias(f"_v_{k}") for k in cells])


def _helpers(prepared: DataFrame, key: str):
    if f"_s_{key}" not in prepared.columns:
        return None
    return F.col(f"_s_{key}"), F.col(f"_n_{key}"), F.col(f"_v_{key}")


def recoded_columns(prepared: DataFrame) -> dict[str, Column]:
    """Every conformed column except the pseudonym, as expressions over a ``prepare``d survey.

    Scores are expressions of their own; ``wellbeing_index`` reads the score
    columns ``stress``, ``balance`` and ``productivity`` of the same select
    and is added by ``conform_survey`` in a later projection.
    """
    region, country = geography(prepared)
    out = {
        "work_mode": work_mode(prepared),
        "industry": industry(prepared),
        "role": role(prepared),
    }
    size = _helpers(prepared, "size")
    out["company_size"] = F.lit("Unknown") if size is None else R.company_size(size[0], n=size[1])
    hours = _helpers(prepared, "hours")
    out["weekly_hours"] = F.lit(None).cast("int") if hours is None else R.weekly_hours(hours[0], value=hours[2])
    gender = _helpers(prepared, "gender")
    out["gender"] = F.lit("Other") if gender is None else R.gender(gender[0], n=gender[1])
    age = _helpers(prepared, "age")
    out["age_band"] = F.lit("Unknown") if age is None else R.age_band(age[0], value=age[2])
    out["region"], out["country"] = region, country
    scores = {"stress": (R.stress_score, "stress_text"), "balance": (R.balance_score, "balance_text"),
              "productivity": (R.productivity_score, "productivity_text"),
              "satisfaction": (R.productivity_score, "satisfaction_text")}
    for name, (rule, key) in scores.items():
        _, n, v = _helpers(prepared, key)
        out[name] = rule(F.col(f"_{key}"), n=n, value=v)
    out["has_support"] = has_support(prepared)
    date = _helpers(prepared, "date")
    out["record_date"] = F.lit(None).cast("date") if date is None else R.record_date(date[0], stripped=date[0])
    return out


def pseudonyms(survey: DataFrame, salt: str = "") -> DataFrame:
    """The pseudonym of every response, from its 0-based position by ``response_id`` and its age text."""
    positioned = with_position(survey.select("response_id", *[c for c in ("Age",) if c in survey.columns]), "response_id", "position")
    return positioned.select("response_id", R.pseudonym(F.col("position"), _col(positioned, "Age"), salt=salt).alias("employee_id"))


def conform_survey(survey: DataFrame, with_pseudonym: bool = True, salt: str = "", carry=()) -> DataFrame:
    """One conformed row per survey row, repeats kept, in the conformed column order.

    ``survey`` is a cleaned export (see ``wellmart.sources.surveys``). The
    pseudonym needs each row's position by ``response_id``: the survey is parted into
    ranges of ids, recoded there and stored, and each range then adds the rows before it.
    Without ``with_pseudonym`` the result is a plain projection and ``employee_id`` is left out.
    Raw cells named in ``carry`` follow as ``_raw_<name>`` columns (NULL when
    the survey lacks them), for lookups on raw fields.
    """
    no_text = F.lit(None).cast("string")
    raw = {f"_raw_{c}": F.col(f"`{c}`") if c in survey.columns else no_text for c in carry}
    if with_pseudonym:
        raw["_age_text"] = F.col("Age") if "Age" in survey.columns else no_text

    def recode(rows: DataFrame) -> DataFrame:
        prepared = prepare(rows)
        recoded = prepared.select("response_id", *[c.alias(name) for name, c in (recoded_columns(prepared) | raw).items()])
        return recoded.withColumn("wellbeing_index", R.wellbeing_index(F.col("stress"), F.col("balance"), F.col("productivity")))

    if with_pseudonym:
        recoded = with_position(survey, "response_id", "position", recode)
        age_text = F.col("_age_text") if "Age" in survey.columns else None
        recoded = recoded.withColumn("employee_id", R.pseudonym(F.col("position"), age_text, salt=salt))
    else:
        recoded = recode(survey)
    return recoded.select(*[c for c in CONFORMED_COLUMNS if with_pseudonym or c != "employee_id"], *[f"_raw_{c}" for c in carry])
