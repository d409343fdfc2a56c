"""Reference SQL for the named queries, written for DuckDB over the same tables.

Each constant states, as plain SQL over tables registered under their own
names, what one query returns. The test suite runs them in DuckDB and compares
the results with the Spark jobs. They are a statement of the rules, not a
second implementation to run in production: they use global windows and
nested-loop lookups that would not scale.
"""

from __future__ import annotations

from wellmart.functions.recode import (
    AGE_BANDS, BALANCE_RULES, COMPANY_SIZE_RULES, FEMALE_WORDS, HOURS_BANDS, HOURS_BANDS_DOCUMENTED,
    HOURS_TOP_BAND, HOURS_UNKNOWN_BAND, MALE_WORDS, PRODUCTIVITY_RULES, STRESS_WORDS, SUPPORT_WORDS,
)
from wellmart.functions.text import MISSING_TOKENS, NUMERAL_PATTERN
from wellmart.sources.surveys import REMOTE_COLUMNS, REMOTE_EXPECTED, TECH_COLUMNS, TECH_EXPECTED


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _clean(c: str) -> str:
    return f'CASE WHEN "{c}" = \'\' OR "{c}" IN {_in(MISSING_TOKENS)} THEN NULL ELSE "{c}" END AS "{c}"'


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _norm(x: str) -> str:
    return f"lower({_strip(x)})"


def _num(x: str) -> str:
    s = _strip(x)
    pattern = NUMERAL_PATTERN.strip("^$")
    return (f"(CASE WHEN regexp_full_match({s}, '{pattern}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def _contains_any(x: str, parts) -> str:
    return "(" + " OR ".join(f"contains({x}, {_q(p)})" for p in parts) + ")"


def _clamp(x: str) -> str:
    return f"CAST(least(greatest(trunc({x}), 1), 5) AS INTEGER)"


def _stress(t: str) -> str:
    branches = " ".join(f"WHEN {_norm(t)} IN {_in(words)} THEN {score}" for score, words in STRESS_WORDS)
    return f"(CASE WHEN {t} IS NULL THEN 3 {branches} WHEN {_num(t)} IS NOT NULL THEN {_clamp(_num(t))} ELSE 3 END)"


def _ladder(t: str, rules) -> str:
    branches = " ".join(f"WHEN {_contains_any(_norm(t), parts)} THEN {score}" for score, parts in rules)
    return f"(CASE WHEN {t} IS NULL THEN 3 WHEN {_num(t)} IS NOT NULL THEN {_clamp(_num(t))} {branches} ELSE 3 END)"


def _gender(c: str) -> str:
    return (f"(CASE WHEN {_norm(c)} IN {_in(MALE_WORDS)} THEN 'Male' "
            f"WHEN {_norm(c)} IN {_in(FEMALE_WORDS)} THEN 'Female' ELSE 'Other' END)")


def _age_band(c: str) -> str:
    a = f"trunc({_num(c)})"
    bands = " ".join(f"WHEN {a} <= {upper} THEN {_q(label)}" for upper, label in AGE_BANDS)
    return f"(CASE WHEN {a} IS NULL THEN 'Unknown' WHEN {a} < 18 THEN 'Under 18' {bands} ELSE '65+' END)"


def _company_size(c: str) -> str:
    branches = " ".join(f"WHEN {_contains_any(_norm(c), parts)} THEN {_q(label)}" for label, parts in COMPANY_SIZE_RULES)
    return f"(CASE {branches} ELSE 'Unknown' END)"


def _hours(c: str) -> str:
    r = f"round({_num(c)})"
    return f"(CASE WHEN {r} BETWEEN -2147483648 AND 2147483647 THEN CAST({r} AS INTEGER) END)"


def _support(cols) -> str:
    if not cols:
        return "false"
    return "(" + " OR ".join(f"coalesce(lower(\"{c}\") IN {_in(SUPPORT_WORDS)}, false)" for c in cols) + ")"


def _date(c: str) -> str:
    s = _strip(c)
    time_of_day = "([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?)?"
    year_first = f"[0-9]{{4}}([-/])[0-9]{{1,2}}[-/][0-9]{{1,2}}{time_of_day}"
    year_last = f"[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{time_of_day}"
    # The three numbers of the date, whatever stands between them.
    numbers = f"list_transform(regexp_extract_all({s}, '[0-9]+')[1:3], lambda x: TRY_CAST(x AS INTEGER))"

    def date(year, month, day):
        return (f"CAST(try_strptime(printf('%04d-%02d-%02d', {numbers}[{year}], {numbers}[{month}], {numbers}[{day}]), "
                f"'%Y-%m-%d') AS DATE)")

    return (f"(CASE WHEN regexp_full_match({s}, '{year_first}') AND NOT regexp_matches({s}, '^[0-9]+(-[0-9]+/|/[0-9]+-)') "
            f"THEN {date(1, 2, 3)} WHEN NOT regexp_full_match({s}, '{year_last}') THEN NULL "
            f"WHEN {numbers}[1] > 12 THEN {date(3, 2, 1)} ELSE {date(3, 1, 2)} END)")


def _fallback(first: str, second: str | None) -> str:
    other = f'"{second}"' if second else "CAST(NULL AS VARCHAR)"
    return f'(CASE WHEN {_num(chr(34) + first + chr(34))} = 0 THEN {other} ELSE "{first}" END)'


_EXPORT = "response_id, source_file, line_no, received_at"

REMOTE_CLEAN = ("SELECT " + _EXPORT + ", " + ", ".join(_clean(c) for c in REMOTE_COLUMNS)
                + " FROM remote_responses")
TECH_CLEAN = ("SELECT response_id, source_file, line_no, " + ", ".join(_clean(c) for c in TECH_COLUMNS)
              + " FROM tech_responses")

# Measure texts of each layout: stress, balance, productivity, satisfaction.
_REMOTE_TEXTS = (
    f"{_fallback('Stress_Level', None)} AS stress_text, {_fallback('Work_Life_Balance', None)} AS balance_text, "
    f"\"Productivity\" AS productivity_text, {_fallback('Mental_Health_Condition', None)} AS satisfaction_text"
)
_TECH_TEXTS = ("\"work_interfere\" AS stress_text, \"no_employees\" AS balance_text, "
               "CAST(NULL AS VARCHAR) AS productivity_text, \"treatment\" AS satisfaction_text")

_REMOTE_ATTRS = (
    "coalesce(\"Work_Location\", 'Unknown') AS work_mode, coalesce(\"Industry\", 'Unknown') AS industry, "
    "coalesce(\"Employment_Status\", 'Unknown') AS role, " + _company_size('"Company_Size"') + " AS company_size, "
    + _hours('"Hours_Worked_Per_Week"') + " AS weekly_hours, " + _gender('"Gender"') + " AS gender, "
    + _age_band('"Age"') + " AS age_band, coalesce(\"Region\", 'Unknown') AS region, 'Unknown' AS country, "
    + _support(["Access_to_Mental_Health_Resources"]) + " AS has_support, "
    + _date('"Date"') + " AS record_date"
)
_TECH_ATTRS = (
    "(CASE WHEN \"remote_work\" IN ('No', '0') THEN 'In-Person' WHEN \"remote_work\" IN ('Yes', '1') THEN 'Remote' "
    "ELSE 'Unknown' END) AS work_mode, "
    "(CASE WHEN \"tech_company\" IN ('No', '0') THEN 'Non-Tech' WHEN \"tech_company\" IN ('Yes', '1') THEN 'Tech' "
    "ELSE 'Unknown' END) AS industry, 'Unknown' AS role, " + _company_size('"no_employees"') + " AS company_size, "
    "CAST(NULL AS INTEGER) AS weekly_hours, " + _gender('"Gender"') + " AS gender, "
    + _age_band('"Age"') + " AS age_band, coalesce(\"state\", 'Unknown') AS region, "
    "coalesce(\"Country\", 'Unknown') AS country, "
    + _support(["benefits", "care_options", "wellness_program", "seek_help"]) + " AS has_support, "
    + _date('"timestamp"') + " AS record_date"
)

_SCORES = (
    _stress("stress_text") + " AS stress, " + _ladder("balance_text", BALANCE_RULES) + " AS balance, "
    + _ladder("productivity_text", PRODUCTIVITY_RULES) + " AS productivity, "
    + _ladder("satisfaction_text", PRODUCTIVITY_RULES) + " AS satisfaction"
)


def _conformed(clean: str, attrs: str, texts: str) -> str:
    """Conformed rows of one survey: attributes, scores, index, support flag, pseudonym, date."""
    return f"""
SELECT response_id, work_mode, industry, role, company_size, weekly_hours, gender, age_band, region, country,
       stress, balance, productivity,
       round(least(greatest((6 - stress + balance + productivity) / 3 * 2, 1.0), 10.0), 2) AS wellbeing_index,
       has_support, satisfaction,
       substr(sha256(CAST(position AS VARCHAR) || '_' || coalesce(age_text, 'nan')), 1, 16) AS employee_id,
       record_date, stress_text, balance_text, productivity_text, satisfaction_text
FROM (
  SELECT *, {_SCORES} FROM (
    SELECT response_id, "Age" AS age_text, row_number() OVER (ORDER BY response_id) - 1 AS position,
           {attrs}, {texts}
    FROM ({clean}) cleaned
  ) texts
) scored"""


REMOTE_CONFORMED = _conformed(REMOTE_CLEAN, _REMOTE_ATTRS, _REMOTE_TEXTS)
TECH_CONFORMED = _conformed(TECH_CLEAN, _TECH_ATTRS, _TECH_TEXTS)

CONFORMED_COLUMNS_SQL = ("response_id, work_mode, industry, role, company_size, weekly_hours, gender, age_band, "
                         "region, country, stress, balance, productivity, wellbeing_index, has_support, "
                         "satisfaction, employee_id, record_date")


def _both(columns: str) -> str:
    return (f"SELECT 'remote' AS dataset, response_id, {columns} FROM ({REMOTE_CONFORMED}) r "
            f"UNION ALL SELECT 'tech' AS dataset, response_id, {columns} FROM ({TECH_CONFORMED}) t")


SCAN_REMOTE_SURVEY = REMOTE_CLEAN
SCAN_TECH_SURVEY = TECH_CLEAN
EXTRACT_SURVEYS = f"""
WITH counts AS (
  SELECT 'remote' AS dataset, count(*) AS rows, {len(REMOTE_COLUMNS)} AS columns FROM remote_responses
  UNION ALL SELECT 'tech', count(*), {len(TECH_COLUMNS)} FROM tech_responses)
SELECT dataset, CAST(rows AS BIGINT) AS rows, CAST(columns AS INTEGER) AS columns FROM counts
UNION ALL SELECT 'total', CAST(sum(rows) AS BIGINT), CAST(NULL AS INTEGER) FROM counts"""

RECODE_GENDER = _both("gender")
BAND_AGE = _both("age_band")
RECODE_COMPANY_SIZE = _both("company_size")
DERIVE_WORK_MODE = _both("work_mode")
DERIVE_INDUSTRY = _both("industry")
DERIVE_ROLE = _both("role")
COERCE_HOURS = _both("weekly_hours")
DERIVE_GEOGRAPHY = _both("region, country")
PARSE_RECORD_DATE = _both("record_date")
SELECT_MEASURE_SOURCES = _both("stress_text, balance_text, productivity_text, satisfaction_text")
SCORE_STRESS = _both("stress")
SCORE_PRODUCTIVITY = _both("productivity")
SCORE_BALANCE = _both("balance")
SCORE_SATISFACTION = _both("satisfaction")
WELLBEING_INDEX = _both("stress, balance, productivity, wellbeing_index")
FLAG_SUPPORT = _both("has_support")
PSEUDONYMIZE_ID = _both("employee_id")
RECODE_REMOTE_SURVEY = f"SELECT {CONFORMED_COLUMNS_SQL} FROM ({REMOTE_CONFORMED}) r"
RECODE_TECH_SURVEY = f"SELECT {CONFORMED_COLUMNS_SQL} FROM ({TECH_CONFORMED}) t"

DISTINCT_WITH_SURROGATE_KEY = f"""
SELECT "Region", "Gender", CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS id
FROM (SELECT "Region", "Gender", min(response_id) AS first_seen FROM ({REMOTE_CLEAN}) c GROUP BY ALL) g"""

_WORK = "work_mode, industry, role, company_size, weekly_hours"
_DEMO = "gender, age_band, region, country"


def _dim_work(conformed: str) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS work_id, {_WORK}
FROM (SELECT {_WORK}, min(response_id) AS first_seen FROM ({conformed}) c GROUP BY ALL) g"""


def _dim_demo(conformed: str) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS demographic_id, {_DEMO}
FROM (SELECT {_DEMO}, min(response_id) AS first_seen FROM ({conformed}) c GROUP BY ALL) g"""


DIM_WORK = _dim_work(REMOTE_CONFORMED)
DIM_DEMOGRAPHICS = _dim_demo(REMOTE_CONFORMED)


def _exact_keys(conformed: str) -> str:
    on_work = " AND ".join(f"c.{a} IS NOT DISTINCT FROM w.{a}" for a in _WORK.split(", "))
    on_demo = " AND ".join(f"c.{a} IS NOT DISTINCT FROM d.{a}" for a in _DEMO.split(", "))
    return f"""SELECT c.*, w.work_id, d.demographic_id
FROM ({conformed}) c
LEFT JOIN ({_dim_work(conformed)}) w ON {on_work}
LEFT JOIN ({_dim_demo(conformed)}) d ON {on_demo}"""


LOOKUP_EXACT_KEY = f"SELECT response_id, work_id, demographic_id FROM ({_exact_keys(REMOTE_CONFORMED)}) k"

# Scored lookup, brute force over distinct raw probes.
LOOKUP_BEST_MATCH = f"""
WITH raw AS ({REMOTE_CLEAN}),
work AS ({DIM_WORK}),
demo AS ({DIM_DEMOGRAPHICS}),
wp AS (SELECT DISTINCT "Work_Location" AS a, "Industry" AS b FROM raw),
dp AS (SELECT DISTINCT "Gender" AS a, "Region" AS b FROM raw),
wbest AS (
  SELECT a, b, work_id FROM (
    SELECT wp.a, wp.b, work.work_id,
           row_number() OVER (PARTITION BY wp.a, wp.b ORDER BY
             (CASE WHEN lower(work.work_mode) = lower(wp.a) THEN 1 ELSE 0 END)
             + (CASE WHEN lower(work.industry) = lower(wp.b) THEN 1 ELSE 0 END) DESC, work.work_id) AS rk
    FROM wp, work) s WHERE rk = 1),
dbest AS (
  SELECT a, b, demographic_id FROM (
    SELECT dp.a, dp.b, demo.demographic_id,
           row_number() OVER (PARTITION BY dp.a, dp.b ORDER BY
             (CASE WHEN lower(demo.gender) = lower(dp.a) THEN 1 ELSE 0 END)
             + (CASE WHEN lower(demo.region) = lower(dp.b) THEN 1 ELSE 0 END) DESC, demo.demographic_id) AS rk
    FROM dp, demo) s WHERE rk = 1)
SELECT raw.response_id, wbest.work_id, dbest.demographic_id
FROM raw
LEFT JOIN wbest ON raw."Work_Location" IS NOT DISTINCT FROM wbest.a AND raw."Industry" IS NOT DISTINCT FROM wbest.b
LEFT JOIN dbest ON raw."Gender" IS NOT DISTINCT FROM dbest.a AND raw."Region" IS NOT DISTINCT FROM dbest.b"""

LOOKUP_SUPPORT_KEY = f"""
SELECT response_id, CAST(CASE WHEN has_support THEN 1 ELSE 5 END AS BIGINT) AS support_id
FROM ({REMOTE_CONFORMED}) c"""

_FIRST_MONTH_2024 = (2024 - 2020) * 12 + 1


def _time_exact(date_col: str) -> str:
    return (f"CAST(CASE WHEN year({date_col}) = 2024 THEN (2024 - 2020) * 12 + month({date_col}) "
            f"ELSE {_FIRST_MONTH_2024} END AS BIGINT)")


LOOKUP_TIME_KEY = f"""
SELECT response_id, {_time_exact('record_date')} AS time_id_exact,
       CAST({_FIRST_MONTH_2024} AS BIGINT) AS time_id_reference
FROM ({REMOTE_CONFORMED}) c"""

_FACT_TAIL = ("CAST(CASE WHEN has_support THEN 1 ELSE 5 END AS BIGINT) AS support_id, stress, balance, productivity, "
              "wellbeing_index, has_support, satisfaction, record_date AS recorded_on")


def _fact_exact(conformed: str) -> str:
    return f"""SELECT response_id, employee_id, work_id, demographic_id, {_time_exact('record_date')} AS time_id,
       {_FACT_TAIL}
FROM ({_exact_keys(conformed)}) k"""


FACT_WELLBEING = _fact_exact(REMOTE_CONFORMED)
FACT_WELLBEING_TECH = _fact_exact(TECH_CONFORMED)
FACT_WELLBEING_REFERENCE_KEYS = f"""
SELECT c.response_id, c.employee_id, b.work_id, b.demographic_id, CAST({_FIRST_MONTH_2024} AS BIGINT) AS time_id,
       {_FACT_TAIL}
FROM ({REMOTE_CONFORMED}) c JOIN ({LOOKUP_BEST_MATCH}) b USING (response_id)"""


# Measures over fact rows: exact half-up rounding of integer sums.

def _avg(x: str, unit: int = 1) -> str:
    s, n = f"sum({x})", f"count({x})"
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) * 100 + {n} * {unit}) // (2 * {n} * {unit})) "
            f"AS DOUBLE) / 100 END")


def _pct(cond: str) -> str:
    k, n = f"count(*) FILTER (WHERE {cond})", "count(*)"
    return f"CASE WHEN {n} > 0 THEN CAST((2 * {k} * 1000 + {n}) // (2 * {n}) AS DOUBLE) / 10 END"


_W = "CAST(round(wellbeing_index * 100) AS BIGINT)"
AVG_WELLBEING = _avg(_W, unit=100)
AVG_STRESS, AVG_BALANCE, AVG_PRODUCTIVITY = _avg("stress"), _avg("balance"), _avg("productivity")
HIGH_STRESS, SUPPORT, SUSTAINED = _pct("stress >= 4"), _pct("has_support"), _pct("productivity >= 4")
N = "CAST(count(*) AS BIGINT)"

_FW = "mart_fact f JOIN mart_work w ON f.work_id = w.work_id"
_FWD = _FW + " JOIN mart_demographics d ON f.demographic_id = d.demographic_id"

KPI_GLOBAL = f"""SELECT {AVG_WELLBEING} AS avg_wellbeing, {HIGH_STRESS} AS high_stress_pct, {SUPPORT} AS support_pct,
       {SUSTAINED} AS sustained_productivity_pct, {N} AS n FROM mart_fact"""

KPI_BY_WORK_MODE = f"""SELECT work_mode, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing, {AVG_STRESS} AS avg_stress,
       {AVG_BALANCE} AS avg_balance, {AVG_PRODUCTIVITY} AS avg_productivity, {HIGH_STRESS} AS high_stress_pct,
       {SUSTAINED} AS sustained_productivity_pct
FROM {_FW} GROUP BY work_mode"""

KPI_GENDER_GAP = f"""SELECT work_mode, gender, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing, {AVG_STRESS} AS avg_stress
FROM {_FWD} WHERE gender IN ('Male', 'Female') GROUP BY work_mode, gender"""


def _positioned(inner: str, order: str) -> str:
    return f"SELECT *, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position FROM ({inner}) g ORDER BY position"


WORK_MODE_IMPACT = _positioned(
    f"""SELECT work_mode, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing, {AVG_STRESS} AS avg_stress,
       {AVG_BALANCE} AS avg_balance, {HIGH_STRESS} AS high_stress_pct FROM {_FW} GROUP BY work_mode""",
    "avg_wellbeing, work_mode")

WORK_MODE_IMPACT_FROM_SURVEY = _positioned(
    f"""SELECT work_mode, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing, {AVG_STRESS} AS avg_stress,
       {AVG_BALANCE} AS avg_balance, {HIGH_STRESS} AS high_stress_pct FROM ({REMOTE_CONFORMED}) c GROUP BY work_mode""",
    "avg_wellbeing, work_mode")

WORST_REMOTE_INDUSTRIES = f"""SELECT * FROM ({_positioned(
    f'''SELECT industry, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing, {AVG_STRESS} AS avg_stress,
       {HIGH_STRESS} AS high_stress_pct FROM {_FW} WHERE work_mode = 'Remote' GROUP BY industry
       HAVING count(*) >= 30''',
    "avg_wellbeing, industry NULLS LAST")}) p WHERE position <= 10"""

GENDER_IMPACT = _positioned(
    f"""SELECT work_mode, gender, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing, {AVG_STRESS} AS avg_stress,
       {AVG_PRODUCTIVITY} AS avg_productivity FROM {_FWD} WHERE gender IN ('Male', 'Female')
       GROUP BY work_mode, gender""",
    "work_mode, avg_stress DESC, gender")

SUPPORT_IMPACT = _positioned(
    f"""SELECT work_mode, has_support, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing,
       {AVG_PRODUCTIVITY} AS avg_productivity, {SUSTAINED} AS sustained_productivity_pct
       FROM {_FW} GROUP BY work_mode, has_support""",
    "work_mode, has_support")


def _bands_sql(col: str, bands, unknown: str | None) -> str:
    branches = " ".join(f"WHEN {col} <= {upper} THEN {_q(label)}" for upper, label in bands)
    head = f"WHEN {col} IS NULL THEN {_q(unknown)} " if unknown else ""
    return f"(CASE {head}{branches} ELSE {_q(HOURS_TOP_BAND)} END)"


BAND_HOURS = f"SELECT work_id, {_bands_sql('weekly_hours', HOURS_BANDS, HOURS_UNKNOWN_BAND)} AS hours_band FROM mart_work"

HOURS_BAND_IMPACT = _positioned(
    f"""SELECT work_mode, hours_band, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing, {AVG_STRESS} AS avg_stress
       FROM (SELECT f.*, w.work_mode, {_bands_sql('w.weekly_hours', HOURS_BANDS, HOURS_UNKNOWN_BAND)} AS hours_band
             FROM {_FW}) b GROUP BY work_mode, hours_band""",
    "work_mode, substr(hours_band, 1, 1), hours_band")

HOURS_BAND_IMPACT_KNOWN = _positioned(
    f"""SELECT work_mode, hours_band, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing, {AVG_STRESS} AS avg_stress,
       {AVG_PRODUCTIVITY} AS avg_productivity
       FROM (SELECT f.*, w.work_mode, {_bands_sql('w.weekly_hours', HOURS_BANDS_DOCUMENTED, None)} AS hours_band
             FROM {_FW} WHERE w.weekly_hours IS NOT NULL) b GROUP BY work_mode, hours_band""",
    "work_mode, substr(hours_band, 1, 1), hours_band")

AGE_BAND_IMPACT = _positioned(
    f"""SELECT work_mode, age_band, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing, {AVG_BALANCE} AS avg_balance,
       {AVG_STRESS} AS avg_stress FROM {_FWD} GROUP BY work_mode, age_band HAVING count(*) >= 10""",
    "work_mode, age_band")

KPI_SCORECARD = f"""
WITH k AS ({KPI_GLOBAL})
SELECT 'avg_wellbeing' AS kpi, avg_wellbeing AS value, 7.0::DOUBLE AS target, '>=' AS direction,
       avg_wellbeing >= 7.0 AS met FROM k
UNION ALL SELECT 'high_stress_pct', high_stress_pct, 20.0, '<', high_stress_pct < 20.0 FROM k
UNION ALL SELECT 'support_pct', support_pct, 80.0, '>=', support_pct >= 80.0 FROM k
UNION ALL SELECT 'sustained_productivity_pct', sustained_productivity_pct, 60.0, '>=',
                 sustained_productivity_pct >= 60.0 FROM k"""

KPI_MONTHLY_TREND = f"""SELECT t.year, t.month, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing,
       {HIGH_STRESS} AS high_stress_pct, {SUPPORT} AS support_pct, {SUSTAINED} AS sustained_productivity_pct
FROM mart_fact f JOIN mart_time t ON f.time_id = t.time_id GROUP BY t.year, t.month ORDER BY t.year, t.month"""

DASHBOARD_STRESS_BY_MODE = f"SELECT work_mode, {N} AS n, {AVG_STRESS} AS avg_stress FROM {_FW} GROUP BY work_mode"

DASHBOARD_WELLBEING_BY_AGE = _positioned(
    f"""SELECT age_band, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing
       FROM mart_fact f JOIN mart_demographics d ON f.demographic_id = d.demographic_id GROUP BY age_band""",
    "age_band")


def _avg_where(x: str, cond: str) -> str:
    s, n = f"sum({x}) FILTER (WHERE {cond})", f"count({x}) FILTER (WHERE {cond})"
    return f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) * 100 + {n}) // (2 * {n})) AS DOUBLE) / 100 END"


DASHBOARD_STRESS_INDUSTRY_GENDER = f"""SELECT industry, {N} AS n,
       {_avg_where('stress', "gender = 'Male'")} AS stress_male,
       {_avg_where('stress', "gender = 'Female'")} AS stress_female,
       {_avg_where('stress', "gender = 'Other'")} AS stress_other
FROM {_FWD} GROUP BY industry"""

DASHBOARD_HOURS_VS_WELLBEING = f"""
WITH rows AS (SELECT w.weekly_hours, f.wellbeing_index FROM {_FW} WHERE w.weekly_hours IS NOT NULL)
SELECT weekly_hours, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing,
       (SELECT corr(weekly_hours, wellbeing_index) FROM rows) AS correlation
FROM rows GROUP BY weekly_hours"""

DASHBOARD_WORST_INDUSTRIES = f"""SELECT position, industry, n, avg_wellbeing FROM ({_positioned(
    f"SELECT industry, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing FROM {_FW} GROUP BY industry",
    "avg_wellbeing, industry NULLS LAST")}) p WHERE position <= 10"""

STAR_JOIN = f"""SELECT f.employee_id, f.work_id, f.demographic_id, f.time_id, f.support_id, f.stress, f.balance,
       f.productivity, f.wellbeing_index, f.has_support, f.satisfaction, f.recorded_on, w.work_mode, w.industry,
       w.role, w.company_size, w.weekly_hours, d.gender, d.age_band, d.region, d.country FROM {_FWD}"""



# Survey checks.

def _required(dataset: str, table: str, expected) -> str:
    names = ", ".join(f"({i}, {_q(c)})" for i, c in enumerate(expected))
    return f"""SELECT {_q(dataset)} AS dataset, e.name AS column_name,
       e.name IN (SELECT column_name FROM (DESCRIBE {table})) AS present
FROM (VALUES {names}) e(i, name)"""


CHECK_REQUIRED_COLUMNS = (_required("remote", "remote_responses", REMOTE_EXPECTED) + " UNION ALL "
                          + _required("tech", "tech_responses", TECH_EXPECTED))

CHECK_SHAPE = f"""SELECT 'remote' AS dataset, CAST(count(*) AS BIGINT) AS rows, {len(REMOTE_COLUMNS)} AS columns,
       count(*) > 0 AS has_rows, {len(REMOTE_COLUMNS)} >= 10 AS enough_columns FROM remote_responses
UNION ALL SELECT 'tech', CAST(count(*) AS BIGINT), {len(TECH_COLUMNS)}, count(*) > 0, {len(TECH_COLUMNS)} >= 15
FROM tech_responses"""

_REMOTE_DUP_COLS = ", ".join(["source_file", "received_at"] + [f'"{c}"' for c in REMOTE_COLUMNS])
_TECH_DUP_COLS = ", ".join(["source_file"] + [f'"{c}"' for c in TECH_COLUMNS])


def _duplicates(dataset: str, clean: str, cols: str) -> str:
    return f"""SELECT {_q(dataset)} AS dataset, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM ({clean}) c) d) AS BIGINT) AS duplicate_rows,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM ({clean}) c) d) AS passed
FROM ({clean}) all_rows"""


CHECK_DUPLICATES = (_duplicates("remote", REMOTE_CLEAN, _REMOTE_DUP_COLS) + " UNION ALL "
                    + _duplicates("tech", TECH_CLEAN, _TECH_DUP_COLS))


def _populated(dataset: str, clean: str, cols) -> str:
    return " UNION ALL ".join(
        f"""SELECT {_q(dataset)} AS dataset, {_q(c)} AS column_name, CAST(count("{c}") AS BIGINT) AS non_missing,
       count("{c}") > 0 AS passed FROM ({clean}) c""" for c in cols)


CHECK_POPULATED = (_populated("remote", REMOTE_CLEAN, ["Work_Location", "Mental_Health_Condition", "Age", "Gender"])
                   + " UNION ALL " + _populated("tech", TECH_CLEAN, ["Gender"]))


def _range(dataset: str, clean: str, col: str, cond: str) -> str:
    v = _num(f'"{col}"')
    broken = f'"{col}" IS NOT NULL AND NOT coalesce({cond.format(v=v)}, false)'
    return f"""SELECT {_q(dataset)} AS dataset, {_q(col)} AS column_name, CAST(count("{col}") AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE {broken}) AS BIGINT) AS violations,
       count(*) FILTER (WHERE {broken}) = 0 AS passed FROM ({clean}) c"""


_AGE_OK = "{v} >= 18 AND {v} <= 80"
_HOURS_OK = "{v} > 0 AND {v} <= 80"
CHECK_RANGES = " UNION ALL ".join([
    _range("remote", REMOTE_CLEAN, "Age", _AGE_OK),
    _range("remote", REMOTE_CLEAN, "Hours_Worked_Per_Week", _HOURS_OK),
    _range("tech", TECH_CLEAN, "Age", _AGE_OK),
])


def _suite(dataset: str) -> str:
    shape = f"(SELECT * FROM ({CHECK_SHAPE}) s WHERE dataset = {_q(dataset)})"
    dup = f"(SELECT * FROM ({CHECK_DUPLICATES}) s WHERE dataset = {_q(dataset)})"
    pop = f"(SELECT * FROM ({CHECK_POPULATED}) s WHERE dataset = {_q(dataset)})"
    rng = f"(SELECT * FROM ({CHECK_RANGES}) s WHERE dataset = {_q(dataset)})"
    return f"""
SELECT CAST(position AS INTEGER) AS position, check_name, passed, CAST(observed AS BIGINT) AS observed FROM (
  SELECT 1 AS position, 'has_rows' AS check_name, has_rows AS passed, rows AS observed FROM {shape} a
  UNION ALL SELECT 2, 'min_columns', enough_columns, columns FROM {shape} b
  UNION ALL SELECT 3, 'no_exact_duplicates', passed, duplicate_rows FROM {dup} c
  UNION ALL SELECT 3 + row_number() OVER (ORDER BY CASE column_name WHEN 'Work_Location' THEN 1
                WHEN 'Mental_Health_Condition' THEN 2 WHEN 'Age' THEN 3 ELSE 4 END),
         'populated_' || column_name, passed, non_missing FROM {pop} d
  UNION ALL SELECT (SELECT 3 + count(*) FROM {pop} e) + CASE column_name WHEN 'Age' THEN 1 ELSE 2 END,
         CASE column_name WHEN 'Age' THEN 'age_in_range' ELSE 'hours_in_range' END, passed, violations FROM {rng} f
) suite"""


VALIDATE_REMOTE_SURVEY = _suite("remote")
VALIDATE_TECH_SURVEY = _suite("tech")

VALIDATION_REPORT = f"""
WITH checks AS (
  SELECT 'remote' AS dataset, check_name, passed FROM ({VALIDATE_REMOTE_SURVEY}) r
  UNION ALL SELECT 'tech', check_name, passed FROM ({VALIDATE_TECH_SURVEY}) t),
per AS (SELECT dataset, 'ALL' AS check_name, bool_and(passed) AS passed,
               CAST(sum(CAST(passed AS INTEGER)) AS INTEGER) AS passed_checks,
               CAST(count(*) AS INTEGER) AS total_checks FROM checks GROUP BY dataset)
SELECT dataset, check_name, passed, CAST(passed AS INTEGER) AS passed_checks, 1 AS total_checks FROM checks
UNION ALL SELECT * FROM per
UNION ALL SELECT 'ALL', 'ALL', bool_and(passed), CAST(sum(passed_checks) AS INTEGER),
                 CAST(sum(total_checks) AS INTEGER) FROM per"""


# Star audits.

def _rule_rows(table: str, rules) -> str:
    return " UNION ALL ".join(
        f"SELECT {_q(table)} AS table_name, {_q(rule)} AS rule, {_q(col)} AS column_name, "
        f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM {table}"
        for rule, col, cond in rules)


def _not_null(cols):
    return [("not_null", c, f"{c} IS NULL") for c in cols]


def _ranges(items):
    return [("range", c, f"{c} IS NOT NULL AND {c} NOT BETWEEN {lo} AND {hi}") for c, lo, hi in items]


def _lengths(items):
    return [("length", c, f"{c} IS NOT NULL AND length({c}) > {n}") for c, n in items]


AUDIT_ROW_CONSTRAINTS = " UNION ALL ".join([
    _rule_rows("mart_time", _not_null(["time_id", "year", "month", "quarter", "half"])
               + _ranges([("month", 1, 12), ("quarter", 1, 4), ("half", 1, 2)])),
    _rule_rows("mart_work", _not_null(["work_id", "work_mode"])
               + _lengths([("work_mode", 20), ("industry", 100), ("role", 100), ("company_size", 32)])),
    _rule_rows("mart_demographics", _not_null(["demographic_id", "gender", "age_band"])
               + _lengths([("gender", 20), ("age_band", 20), ("region", 50), ("country", 50)])),
    _rule_rows("mart_support", _not_null(["support_id", "support_type", "available"])
               + _lengths([("support_type", 50)])),
    _rule_rows("mart_fact", _not_null(["employee_id", "work_id", "demographic_id", "time_id", "support_id",
                                       "stress", "balance", "productivity", "wellbeing_index", "has_support"])
               + _ranges([("stress", 1, 5), ("balance", 1, 5), ("productivity", 1, 5), ("satisfaction", 1, 5)])
               + _lengths([("employee_id", 64)])),
])


def _key_audit(table: str, cols) -> str:
    key = ", ".join(cols)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"""SELECT {_q(table)} AS table_name, {_q(','.join(cols))} AS key_columns,
       CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(k), 0) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT {key}, count(*) AS k FROM {table} WHERE {not_null} GROUP BY {key}) g"""


AUDIT_UNIQUE_KEYS = " UNION ALL ".join([
    _key_audit("mart_time", ["time_id"]), _key_audit("mart_time", ["year", "month"]),
    _key_audit("mart_work", ["work_id"]),
    _key_audit("mart_work", ["work_mode", "industry", "role", "company_size", "weekly_hours"]),
    _key_audit("mart_demographics", ["demographic_id"]),
    _key_audit("mart_demographics", ["gender", "age_band", "region", "country"]),
    _key_audit("mart_support", ["support_id"]), _key_audit("mart_support", ["support_type", "available"]),
])


def _orphans(col: str, dim: str) -> str:
    cond = f"f.{col} IS NOT NULL AND f.{col} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)"
    return f"""SELECT {_q(col)} AS column_name, CAST(count(*) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.{col}) AS BIGINT) AS orphan_keys FROM mart_fact f WHERE {cond}"""


AUDIT_FOREIGN_KEYS = " UNION ALL ".join([
    _orphans("work_id", "mart_work"), _orphans("demographic_id", "mart_demographics"),
    _orphans("time_id", "mart_time"), _orphans("support_id", "mart_support"),
])


STREAM_RECODED_RESPONSES = (
    "SELECT response_id, work_mode, industry, role, company_size, weekly_hours, gender, age_band, region, country, "
    "stress, balance, productivity, wellbeing_index, has_support, satisfaction, record_date "
    f"FROM ({REMOTE_CONFORMED}) r")

STREAM_MONTHLY_KPIS = f"""SELECT date_trunc('month', record_date)::DATE AS month, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing,
       {HIGH_STRESS} AS high_stress_pct, {SUPPORT} AS support_pct, {SUSTAINED} AS sustained_productivity_pct
FROM ({REMOTE_CONFORMED}) r GROUP BY 1"""

# Every query with a reference statement, by query name.
# Keeping a loaded star in order

_PROFILES = {"work": (_WORK, "mart_work", "work_id"), "demographic": (_DEMO, "mart_demographics", "demographic_id")}


def _same(one: str, two: str, columns: str) -> str:
    return " AND ".join(f"{one}.{c} IS NOT DISTINCT FROM {two}.{c}" for c in columns.split(", "))


def _profiles(kind: str) -> str:
    """Every profile of the arriving responses, with its id and whether it is new."""
    attrs, dim, id_col = _PROFILES[kind]
    return f"""
SELECT p.*, coalesce(known, (SELECT max({id_col}) FROM {dim}) + row_number() OVER (PARTITION BY known IS NULL ORDER BY first_seen)) AS {id_col},
       known IS NULL AS new_{kind}
FROM (SELECT {attrs}, min((dataset, response_id)) AS first_seen,
             (SELECT min({id_col}) FROM {dim} d WHERE {_same("d", "arriving", attrs)}) AS known
      FROM arriving GROUP BY {attrs}) p"""


MERGE_SURVEYS_INTO_STAR = f"""
WITH arriving AS (
  SELECT 'remote' AS dataset, * FROM ({REMOTE_CONFORMED}) r UNION ALL SELECT 'tech', * FROM ({TECH_CONFORMED}) t),
work AS ({_profiles("work")}),
demographics AS ({_profiles("demographic")})
SELECT a.dataset, a.response_id, CAST(w.work_id AS BIGINT) AS work_id, CAST(d.demographic_id AS BIGINT) AS demographic_id,
       coalesce((SELECT min(time_id) FROM mart_time m WHERE m.year = year(a.record_date) AND m.month = month(a.record_date)),
                (SELECT min(time_id) FROM mart_time)) AS time_id,
       (SELECT min(support_id) FROM mart_support s WHERE s.support_type =
          CASE WHEN a.has_support THEN 'Employee Assistance Program' ELSE 'No Support Available' END) AS support_id,
       w.new_work, d.new_demographic
FROM arriving a JOIN work w ON {_same("a", "w", _WORK)} JOIN demographics d ON {_same("a", "d", _DEMO)}"""


def _merged_id(kind: str) -> str:
    attrs, dim, id_col = _PROFILES[kind]
    return (f"coalesce((SELECT min(other.{id_col}) FROM {dim} one JOIN {dim} other ON {_same('one', 'other', attrs)} "
            f"WHERE one.{id_col} = f.{id_col}), f.{id_col}) AS {id_col}")


_FACT_COLUMNS = ("employee_id, work_id, demographic_id, time_id, support_id, stress, balance, productivity, wellbeing_index, "
                 "has_support, satisfaction, recorded_on")

REPAIR_STAR = f"""
WITH merged AS (SELECT f.* REPLACE ({_merged_id("work")}, {_merged_id("demographic")}) FROM mart_fact f)
SELECT {_FACT_COLUMNS}, CAST(count(*) AS BIGINT) AS copies, nullif(concat_ws(',',
         CASE WHEN NOT coalesce(balance BETWEEN 1 AND 5, false) THEN 'balance' END,
         CASE WHEN demographic_id IS NULL OR demographic_id NOT IN (SELECT demographic_id FROM mart_demographics) THEN 'demographic_id' END,
         CASE WHEN NOT coalesce(productivity BETWEEN 1 AND 5, false) THEN 'productivity' END,
         CASE WHEN satisfaction NOT BETWEEN 1 AND 5 THEN 'satisfaction' END,
         CASE WHEN NOT coalesce(stress BETWEEN 1 AND 5, false) THEN 'stress' END,
         CASE WHEN support_id IS NULL OR support_id NOT IN (SELECT support_id FROM mart_support) THEN 'support_id' END,
         CASE WHEN time_id IS NULL OR time_id NOT IN (SELECT time_id FROM mart_time) THEN 'time_id' END,
         CASE WHEN work_id IS NULL OR work_id NOT IN (SELECT work_id FROM mart_work) THEN 'work_id' END), '') AS broken
FROM merged GROUP BY {_FACT_COLUMNS}"""


def _faults(dataset: str, clean: str, columns: str, hours: str) -> str:
    age = _num('"Age"')
    return f"""
SELECT '{dataset}' AS dataset, response_id, nullif(min(response_id) OVER (PARTITION BY {columns}), response_id) AS repeat_of,
       "Age" IS NOT NULL AND NOT coalesce({age} BETWEEN 18 AND 80, false) AS bad_age, {hours} AS bad_hours
FROM ({clean}) c"""


_HOURS = _num('"Hours_Worked_Per_Week"')
QUARANTINE_RESPONSES = f"""
SELECT *, repeat_of IS NULL AND NOT bad_age AND NOT bad_hours AS accepted FROM (
{_faults("remote", REMOTE_CLEAN, "source_file, received_at, " + ", ".join(f'"{c}"' for c in REMOTE_COLUMNS),
         f'"Hours_Worked_Per_Week" IS NOT NULL AND NOT coalesce({_HOURS} > 0 AND {_HOURS} <= 80, false)')}
UNION ALL {_faults("tech", TECH_CLEAN, "source_file, " + ", ".join(f'"{c}"' for c in TECH_COLUMNS), "false")}) f"""

# Statistics over the star

_SUSTAINED_FLAG = "CAST(productivity >= 4 AS INTEGER)"
_COMPARED = (
    ("PA-01", "stress", "stress", ">", "work_mode = 'Remote'", "work_mode = 'In-Person'"),
    ("PA-01", "balance", "balance", "<", "work_mode = 'Remote'", "work_mode = 'In-Person'"),
    ("PA-02", "wellbeing_index", "wellbeing_index", "<", "work_mode = 'Remote' AND industry IN ('Technology', 'Healthcare')",
     "work_mode = 'Remote' AND industry NOT IN ('Technology', 'Healthcare')"),
    ("PA-03", "stress", "stress", ">", "work_mode = 'Remote' AND gender = 'Female'", "work_mode = 'Remote' AND gender = 'Male'"),
    ("PA-03", "wellbeing_index", "wellbeing_index", "<", "work_mode = 'Remote' AND gender = 'Female'", "work_mode = 'Remote' AND gender = 'Male'"),
    ("PA-04", "sustained_productivity", _SUSTAINED_FLAG, ">", "has_support", "NOT has_support"),
    ("PA-05", "wellbeing_index", "wellbeing_index", "<", "weekly_hours > 45", "weekly_hours <= 45"),
    ("PA-06", "balance", "balance", "<", "work_mode = 'Remote' AND age_band IN ('46-55', '56-65', '65+')",
     "work_mode = 'Remote' AND age_band NOT IN ('46-55', '56-65', '65+', 'Unknown')"),
)

TEST_HYPOTHESES = "SELECT *, coalesce(CASE WHEN direction = '>' THEN t > 1.96 ELSE t < -1.96 END, false) AS supported FROM (" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS hypothesis, '{measure}' AS measure, count(*) FILTER (WHERE {a}) AS n_a, count(*) FILTER (WHERE {b}) AS n_b,
       avg({x}) FILTER (WHERE {a}) AS mean_a, avg({x}) FILTER (WHERE {b}) AS mean_b,
       (mean_a - mean_b) / nullif(sqrt(var_samp({x}) FILTER (WHERE {a}) / nullif(n_a, 0) + var_samp({x}) FILTER (WHERE {b}) / nullif(n_b, 0)), 0) AS t,
       '{direction}' AS direction
FROM {_FWD}""" for name, measure, x, direction, a, b in _COMPARED) + ") tests"
TEST_HYPOTHESES = TEST_HYPOTHESES.replace("SELECT *,", "SELECT * EXCLUDE (direction),", 1)

_NESTED = ("gender, age_band", "region, country", "work_mode, industry", "role, company_size", "weekly_hours")


def _level(level: int) -> str:
    attrs = ", ".join(_NESTED[:level])
    return f"""
SELECT {level} AS level, '{attrs.replace(", ", ",")}' AS attributes, count(*) AS groups, CAST(sum(size) AS BIGINT) AS persons,
       count(*) FILTER (WHERE size = 1) AS singled_out, CAST(coalesce(sum(size) FILTER (WHERE size < 10), 0) AS BIGINT) AS in_small_groups
FROM (SELECT count(DISTINCT employee_id) AS size FROM {_FWD} GROUP BY {attrs}) g"""


AUDIT_REIDENTIFICATION = " UNION ALL ".join(_level(level) for level in range(1, 6))

# What new exports change


def _drift(dataset: str, clean: str, columns) -> str:
    questions = ", ".join(f'"{c}"' for c in columns if c not in ("Date", "timestamp", "comments"))
    return f"""
SELECT '{dataset}' AS dataset, f.source_file, q.column_name, f.n,
       (SELECT count(*) FROM cells_{dataset} c WHERE c.source_file = f.source_file AND c.column_name = q.column_name AND answer IS NULL) AS missing,
       count(*) FILTER (WHERE a.now > 0 AND a.before = 0 AND a.answer IS NOT NULL) AS new_answers,
       CASE WHEN f.n_before > 0 THEN sum(abs(a.now / f.n - a.before / f.n_before)) / 2 END AS drift
FROM (SELECT one.source_file, count(*) FILTER (WHERE c.source_file = one.source_file) AS n, count(*) FILTER (WHERE c.source_file < one.source_file) AS n_before
      FROM (SELECT DISTINCT source_file FROM {dataset}_responses) one, {dataset}_responses c GROUP BY one.source_file) f
JOIN (SELECT DISTINCT column_name FROM cells_{dataset}) q ON true
JOIN (SELECT one.source_file, c.column_name, c.answer, coalesce(sum(c.k) FILTER (WHERE c.source_file = one.source_file), 0) AS now,
             coalesce(sum(c.k) FILTER (WHERE c.source_file < one.source_file), 0) AS before
      FROM (SELECT DISTINCT source_file FROM {dataset}_responses) one,
           (SELECT source_file, column_name, answer, count(*) AS k FROM cells_{dataset} GROUP BY ALL) c
      GROUP BY one.source_file, c.column_name, c.answer) a ON a.source_file = f.source_file AND a.column_name = q.column_name
GROUP BY f.source_file, q.column_name, f.n, f.n_before""", f"""
cells_{dataset} AS (SELECT * FROM (SELECT source_file, {questions} FROM ({clean}) c) UNPIVOT INCLUDE NULLS (answer FOR column_name IN ({questions})))"""


_REMOTE_DRIFT, _REMOTE_CELLS = _drift("remote", REMOTE_CLEAN, REMOTE_COLUMNS)
_TECH_DRIFT, _TECH_CELLS = _drift("tech", TECH_CLEAN, TECH_COLUMNS)
SURVEY_DRIFT = f"WITH {_REMOTE_CELLS}, {_TECH_CELLS} {_REMOTE_DRIFT} UNION ALL {_TECH_DRIFT}"

KPI_REVISIONS = f"""
WITH recoded AS (SELECT c.*, CAST(date_trunc('month', record_date) AS DATE) AS month, CAST(date_trunc('month', received_at) AS DATE) AS arrived
                 FROM ({REMOTE_CONFORMED}) c JOIN (SELECT response_id, received_at FROM remote_responses) r USING (response_id)),
arrivals AS (SELECT month, arrived, count(*) AS new_rows FROM recoded GROUP BY month, arrived),
stood AS (
  SELECT a.month, a.arrived AS arrival_month, a.new_rows, {N} AS n, {AVG_WELLBEING} AS avg_wellbeing, {HIGH_STRESS} AS high_stress_pct,
         {SUPPORT} AS support_pct, {SUSTAINED} AS sustained_productivity_pct
  FROM arrivals a JOIN recoded r ON r.month IS NOT DISTINCT FROM a.month AND r.arrived <= a.arrived
  GROUP BY a.month, a.arrived, a.new_rows)
SELECT *, NOT EXISTS (SELECT 1 FROM stood later WHERE later.month IS NOT DISTINCT FROM s.month AND later.arrival_month > s.arrival_month
                      AND (later.avg_wellbeing, later.high_stress_pct, later.support_pct, later.sustained_productivity_pct)
                          <> (s.avg_wellbeing, s.high_stress_pct, s.support_pct, s.sustained_productivity_pct)) AS settled
FROM stood s"""

REFERENCE_SQL = {
    "scan_remote_survey": SCAN_REMOTE_SURVEY,
    "scan_tech_survey": SCAN_TECH_SURVEY,
    "extract_surveys": EXTRACT_SURVEYS,
    "recode_gender": RECODE_GENDER,
    "band_age": BAND_AGE,
    "recode_company_size": RECODE_COMPANY_SIZE,
    "derive_work_mode": DERIVE_WORK_MODE,
    "derive_industry": DERIVE_INDUSTRY,
    "derive_role": DERIVE_ROLE,
    "coerce_hours": COERCE_HOURS,
    "derive_geography": DERIVE_GEOGRAPHY,
    "parse_record_date": PARSE_RECORD_DATE,
    "select_measure_sources": SELECT_MEASURE_SOURCES,
    "score_stress": SCORE_STRESS,
    "score_productivity": SCORE_PRODUCTIVITY,
    "score_balance": SCORE_BALANCE,
    "score_satisfaction": SCORE_SATISFACTION,
    "wellbeing_index": WELLBEING_INDEX,
    "flag_support": FLAG_SUPPORT,
    "pseudonymize_id": PSEUDONYMIZE_ID,
    "recode_remote_survey": RECODE_REMOTE_SURVEY,
    "recode_tech_survey": RECODE_TECH_SURVEY,
    "distinct_with_surrogate_key": DISTINCT_WITH_SURROGATE_KEY,
    "dim_work": DIM_WORK,
    "dim_demographics": DIM_DEMOGRAPHICS,
    "lookup_exact_key": LOOKUP_EXACT_KEY,
    "lookup_best_match": LOOKUP_BEST_MATCH,
    "lookup_support_key": LOOKUP_SUPPORT_KEY,
    "lookup_time_key": LOOKUP_TIME_KEY,
    "fact_wellbeing": FACT_WELLBEING,
    "fact_wellbeing_reference_keys": FACT_WELLBEING_REFERENCE_KEYS,
    "fact_wellbeing_tech": FACT_WELLBEING_TECH,
    "work_mode_impact_from_survey": WORK_MODE_IMPACT_FROM_SURVEY,
    "band_hours": BAND_HOURS,
    "star_join": STAR_JOIN,
    "kpi_global": KPI_GLOBAL,
    "kpi_by_work_mode": KPI_BY_WORK_MODE,
    "kpi_gender_gap": KPI_GENDER_GAP,
    "work_mode_impact": WORK_MODE_IMPACT,
    "worst_remote_industries": WORST_REMOTE_INDUSTRIES,
    "gender_impact": GENDER_IMPACT,
    "support_impact": SUPPORT_IMPACT,
    "hours_band_impact": HOURS_BAND_IMPACT,
    "hours_band_impact_known": HOURS_BAND_IMPACT_KNOWN,
    "age_band_impact": AGE_BAND_IMPACT,
    "kpi_scorecard": KPI_SCORECARD,
    "kpi_monthly_trend": KPI_MONTHLY_TREND,
    "dashboard_stress_by_mode": DASHBOARD_STRESS_BY_MODE,
    "dashboard_wellbeing_by_age": DASHBOARD_WELLBEING_BY_AGE,
    "dashboard_stress_industry_gender": DASHBOARD_STRESS_INDUSTRY_GENDER,
    "dashboard_hours_vs_wellbeing": DASHBOARD_HOURS_VS_WELLBEING,
    "dashboard_worst_industries": DASHBOARD_WORST_INDUSTRIES,
    "check_required_columns": CHECK_REQUIRED_COLUMNS,
    "check_shape": CHECK_SHAPE,
    "check_duplicates": CHECK_DUPLICATES,
    "check_populated": CHECK_POPULATED,
    "check_ranges": CHECK_RANGES,
    "validate_remote_survey": VALIDATE_REMOTE_SURVEY,
    "validate_tech_survey": VALIDATE_TECH_SURVEY,
    "validation_report": VALIDATION_REPORT,
    "audit_row_constraints": AUDIT_ROW_CONSTRAINTS,
    "audit_unique_keys": AUDIT_UNIQUE_KEYS,
    "audit_foreign_keys": AUDIT_FOREIGN_KEYS,
    "test_hypotheses": TEST_HYPOTHESES,
    "audit_reidentification": AUDIT_REIDENTIFICATION,
    "survey_drift": SURVEY_DRIFT,
    "kpi_revisions": KPI_REVISIONS,
}
