"""KPI views and analytical queries over the wellbeing star.

Every query aggregates the fact first at the grain of the dimension keys it
needs (a map-side combined aggregate of integer sums and counts), joins that
much smaller table to the dimensions, and re-aggregates by the reported keys.
Sums stay integers (the wellbeing index in hundredths), so the result is exact
in any partitioning, and means and rates are rounded half up at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellmart.functions import recode as R
from wellmart.functions.rounding import hundredths, ratio_half_up

# Partial aggregates: combinable integer sums and counts over fact rows.
PARTIALS = {
    "n": lambda: F.count(F.lit(1)),
    "s_wellbeing": lambda: F.sum(hundredths(F.col("wellbeing_index"))),
    "c_wellbeing": lambda: F.count("wellbeing_index"),
    "s_stress": lambda: F.sum("stress"),
    "c_stress": lambda: F.count("stress"),
    "s_balance": lambda: F.sum("balance"),
    "c_balance": lambda: F.count("balance"),
    "s_productivity": lambda: F.sum("productivity"),
    "c_productivity": lambda: F.count("productivity"),
    "k_high_stress": lambda: F.count_if(F.col("stress") >= 4),
    "k_support": lambda: F.count_if(F.col("has_support")),
    "k_sustained": lambda: F.count_if(F.col("productivity") >= 4),
}

# Final measures from the partials: means to 2 decimals, percentages to 1.
MEASURES = {
    "avg_wellbeing": lambda: ratio_half_up("s_wellbeing", "c_wellbeing", 2, unit=100),
    "avg_stress": lambda: ratio_half_up("s_stress", "c_stress", 2),
    "avg_balance": lambda: ratio_half_up("s_balance", "c_balance", 2),
    "avg_productivity": lambda: ratio_half_up("s_productivity", "c_productivity", 2),
    "high_stress_pct": lambda: ratio_half_up("k_high_stress", "n", 1, multiplier=100),
    "support_pct": lambda: ratio_half_up("k_support", "n", 1, multiplier=100),
    "sustained_productivity_pct": lambda: ratio_half_up("k_sustained", "n", 1, multiplier=100),
}

# KPI targets: (kpi, target, direction).
KPI_TARGETS = (
    ("avg_wellbeing", 7.0, ">="),
    ("high_stress_pct", 20.0, "<"),
    ("support_pct", 80.0, ">="),
    ("sustained_productivity_pct", 60.0, ">="),
)

MALE_FEMALE = ("Male", "Female")


def partial_aggregate(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Fact rows reduced to integer partials per ``keys``."""
    return fact.groupBy(*keys).agg(*[make().alias(name) for name, make in PARTIALS.items()])


def reaggregate(partials: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Sum partials up to coarser ``keys``."""
    return partials.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in PARTIALS])


def finish(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Project the keys, ``n`` and the rounded measures."""
    cols = [F.col(k) for k in keys] + [F.col("n").cast("bigint").alias("n")]
    cols += [MEASURES[m]().alias(m) for m in measures]
    return df.select(*cols)


def by_work(fact: DataFrame, work: DataFrame, fact_keys: list[str] | None = None) -> DataFrame:
    """Partials per work_id (and ``fact_keys``) joined to the work dimension; orphans drop out."""
    partials = partial_aggregate(fact, ["work_id"] + (fact_keys or []))
    return partials.join(work, "work_id")


def by_work_and_demographics(fact: DataFrame, work: DataFrame, demographics: DataFrame, attribute: str) -> DataFrame:
    """Partials per work_id and one demographic attribute, joined to the work dimension.

    The demographic dimension is small whatever the fact, so it meets the fact
    first; few attribute values then remain per work profile.
    """
    described = fact.join(demographics.select("demographic_id", attribute), "demographic_id")
    return partial_aggregate(described, ["work_id", attribute]).join(work, "work_id")


def ranked(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position by ``order`` and return rows in that order.

    Used on aggregated results only, whose size is the number of groups.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy(name)


def kpi_global(fact: DataFrame) -> DataFrame:
    """One row of headline KPIs; an empty fact gives NULL measures and n = 0."""
    totals = fact.agg(*[make().alias(name) for name, make in PARTIALS.items()])
    return finish(totals, [], ["avg_wellbeing", "high_stress_pct", "support_pct", "sustained_productivity_pct"]) \
        .select("avg_wellbeing", "high_stress_pct", "support_pct", "sustained_productivity_pct", "n")


def kpi_by_work_mode(fact: DataFrame, work: DataFrame) -> DataFrame:
    grouped = reaggregate(by_work(fact, work), ["work_mode"])
    return finish(grouped, ["work_mode"], ["avg_wellbeing", "avg_stress", "avg_balance", "avg_productivity",
                                           "high_stress_pct", "sustained_productivity_pct"])


def kpi_gender_gap(fact: DataFrame, work: DataFrame, demographics: DataFrame) -> DataFrame:
    joined = by_work_and_demographics(fact, work, demographics.filter(F.col("gender").isin(*MALE_FEMALE)), "gender")
    grouped = reaggregate(joined, ["work_mode", "gender"])
    return finish(grouped, ["work_mode", "gender"], ["avg_wellbeing", "avg_stress"])


def work_mode_impact(fact: DataFrame, work: DataFrame) -> DataFrame:
    grouped = reaggregate(by_work(fact, work), ["work_mode"])
    out = finish(grouped, ["work_mode"], ["avg_wellbeing", "avg_stress", "avg_balance", "high_stress_pct"])
    return ranked(out, [F.col("avg_wellbeing").asc(), F.col("work_mode").asc()])


def worst_remote_industries(fact: DataFrame, work: DataFrame, min_rows: int = 30, top: int = 10) -> DataFrame:
    remote = work.filter(F.col("work_mode") == "Remote")
    grouped = reaggregate(by_work(fact, remote), ["industry"]).filter(F.col("n") >= min_rows)
    out = finish(grouped, ["industry"], ["avg_wellbeing", "avg_stress", "high_stress_pct"])
    order = [F.col("avg_wellbeing").asc(), F.col("industry").asc_nulls_last()]
    return ranked(out.orderBy(*order).limit(top), order)


def gender_impact(fact: DataFrame, work: DataFrame, demographics: DataFrame) -> DataFrame:
    joined = by_work_and_demographics(fact, work, demographics.filter(F.col("gender").isin(*MALE_FEMALE)), "gender")
    grouped = reaggregate(joined, ["work_mode", "gender"])
    out = finish(grouped, ["work_mode", "gender"], ["avg_wellbeing", "avg_stress", "avg_productivity"])
    return ranked(out, [F.col("work_mode").asc(), F.col("avg_stress").desc(), F.col("gender").asc()])


def support_impact(fact: DataFrame, work: DataFrame) -> DataFrame:
    grouped = reaggregate(by_work(fact, work, ["has_support"]), ["work_mode", "has_support"])
    out = finish(grouped, ["work_mode", "has_support"],
                 ["avg_wellbeing", "avg_productivity", "sustained_productivity_pct"])
    return ranked(out, [F.col("work_mode").asc(), F.col("has_support").asc()])


def _band_order(band: str) -> list[Column]:
    return [F.col("work_mode").asc(), F.substring(F.col(band), 1, 1).asc(), F.col(band).asc()]


def hours_band_impact(fact: DataFrame, work: DataFrame) -> DataFrame:
    banded = work.withColumn("hours_band", R.hours_band(F.col("weekly_hours")))
    grouped = reaggregate(by_work(fact, banded), ["work_mode", "hours_band"])
    out = finish(grouped, ["work_mode", "hours_band"], ["avg_wellbeing", "avg_stress"])
    return ranked(out, _band_order("hours_band"))


def hours_band_impact_known(fact: DataFrame, work: DataFrame) -> DataFrame:
    known = work.filter(F.col("weekly_hours").isNotNull()).withColumn(
        "hours_band", R.hours_band(F.col("weekly_hours"), R.HOURS_BANDS_DOCUMENTED))
    grouped = reaggregate(by_work(fact, known), ["work_mode", "hours_band"])
    out = finish(grouped, ["work_mode", "hours_band"], ["avg_wellbeing", "avg_stress", "avg_productivity"])
    return ranked(out, _band_order("hours_band"))


def age_band_impact(fact: DataFrame, work: DataFrame, demographics: DataFrame, min_rows: int = 10) -> DataFrame:
    grouped = reaggregate(by_work_and_demographics(fact, work, demographics, "age_band"), ["work_mode", "age_band"])
    out = finish(grouped.filter(F.col("n") >= min_rows), ["work_mode", "age_band"],
                 ["avg_wellbeing", "avg_balance", "avg_stress"])
    return ranked(out, [F.col("work_mode").asc(), F.col("age_band").asc()])


def kpi_scorecard(fact: DataFrame) -> DataFrame:
    """Each headline KPI against its target; ``met`` is NULL when the value is NULL."""
    kpis = kpi_global(fact)
    rows = ", ".join(f"'{k}', `{k}`, CAST({t} AS DOUBLE), '{d}'" for k, t, d in KPI_TARGETS)
    long = kpis.select(F.expr(f"stack({len(KPI_TARGETS)}, {rows}) AS (kpi, value, target, direction)"))
    met = (F.when(F.col("direction") == ">=", F.col("value") >= F.col("target"))
           .when(F.col("direction") == "<", F.col("value") < F.col("target")))
    return long.select("kpi", "value", "target", "direction", met.alias("met"))


def kpi_monthly_trend(fact: DataFrame, time: DataFrame) -> DataFrame:
    partials = partial_aggregate(fact, ["time_id"]).join(time, "time_id")
    grouped = reaggregate(partials, ["year", "month"])
    return finish(grouped, ["year", "month"],
                  ["avg_wellbeing", "high_stress_pct", "support_pct", "sustained_productivity_pct"]) \
        .orderBy("year", "month")


def dashboard_stress_by_mode(fact: DataFrame, work: DataFrame) -> DataFrame:
    grouped = reaggregate(by_work(fact, work), ["work_mode"])
    return finish(grouped, ["work_mode"], ["avg_stress"])


def dashboard_wellbeing_by_age(fact: DataFrame, demographics: DataFrame) -> DataFrame:
    partials = partial_aggregate(fact, ["demographic_id"]).join(demographics, "demographic_id")
    out = finish(reaggregate(partials, ["age_band"]), ["age_band"], ["avg_wellbeing"])
    return ranked(out, [F.col("age_band").asc()])


def dashboard_stress_industry_gender(fact: DataFrame, work: DataFrame, demographics: DataFrame) -> DataFrame:
    """One row per industry: n over all genders and mean stress per gender as columns."""
    joined = by_work_and_demographics(fact, work, demographics, "gender")
    aggs = [F.sum("n").alias("n")]
    for label in ("Male", "Female", "Other"):
        hit = F.col("gender") == label
        aggs += [F.sum(F.when(hit, F.col("s_stress"))).alias(f"s_{label}"),
                 F.sum(F.when(hit, F.col("c_stress"))).alias(f"c_{label}")]
    grouped = joined.groupBy("industry").agg(*aggs)
    return grouped.select(
        "industry", F.col("n").cast("bigint").alias("n"),
        *[ratio_half_up(f"s_{label}", f"c_{label}", 2).alias(f"stress_{label.lower()}")
          for label in ("Male", "Female", "Other")])


def _exact_correlation(n: str, sx: str, sy: str, sxy: str, sxx: str, syy: str) -> Column:
    """Pearson correlation from exact integer sums; NULL for fewer than two rows or zero variance.

    The centred products are formed in DECIMAL(38,0), falling back to DOUBLE
    where they would overflow.
    """
    def exact(a, b, c, d):
        return (f"try_subtract(try_multiply(CAST({a} AS DECIMAL(38,0)), CAST({b} AS DECIMAL(38,0))), "
                f"try_multiply(CAST({c} AS DECIMAL(38,0)), CAST({d} AS DECIMAL(38,0))))")

    def approx(a, b, c, d):
        return f"(CAST({a} AS DOUBLE) * {b} - CAST({c} AS DOUBLE) * {d})"

    cov = f"coalesce(CAST({exact(n, sxy, sx, sy)} AS DOUBLE), {approx(n, sxy, sx, sy)})"
    vx = f"coalesce(CAST({exact(n, sxx, sx, sx)} AS DOUBLE), {approx(n, sxx, sx, sx)})"
    vy = f"coalesce(CAST({exact(n, syy, sy, sy)} AS DOUBLE), {approx(n, syy, sy, sy)})"
    return F.expr(f"CASE WHEN {n} >= 2 AND {vx} > 0 AND {vy} > 0 THEN {cov} / (sqrt({vx}) * sqrt({vy})) END")


def dashboard_hours_vs_wellbeing(fact: DataFrame, work: DataFrame) -> DataFrame:
    """Per weekly-hours value: n and mean wellbeing, with the correlation over all rows on every row."""
    y = hundredths(F.col("wellbeing_index"))
    partials = fact.groupBy("work_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("s_wellbeing"), F.count("wellbeing_index").alias("c_wellbeing"),
        F.sum(F.when(y.isNotNull(), 1).otherwise(0)).alias("n_y"),
        F.sum(y * y).alias("s_yy"))
    known = work.filter(F.col("weekly_hours").isNotNull()).select("work_id", "weekly_hours")
    x = F.col("weekly_hours").cast("decimal(38,0)")
    per_hours = partials.join(known, "work_id").groupBy("weekly_hours").agg(
        F.sum("n").alias("n"), F.sum("s_wellbeing").alias("s_wellbeing"),
        F.sum("c_wellbeing").alias("c_wellbeing"),
        F.sum("n_y").alias("n_y"),
        F.sum(x * F.col("n_y")).alias("s_x"),
        F.sum(x * x * F.col("n_y")).alias("s_xx"),
        F.sum(x * F.col("s_wellbeing")).alias("s_xy"),
        F.sum("s_yy").alias("s_yy"))
    totals = per_hours.agg(*[F.sum(c).alias(f"t_{c}") for c in ("n_y", "s_x", "s_xx", "s_wellbeing", "s_xy", "s_yy")])
    corr = _exact_correlation("t_n_y", "t_s_x", "t_s_wellbeing", "t_s_xy", "t_s_xx", "t_s_yy")
    scalar = totals.select(corr.alias("correlation"), F.lit(1).alias("_one"))
    out = per_hours.withColumn("_one", F.lit(1)).join(F.broadcast(scalar), "_one")
    return out.select("weekly_hours", F.col("n").cast("bigint").alias("n"),
                      ratio_half_up("s_wellbeing", "c_wellbeing", 2, unit=100).alias("avg_wellbeing"),
                      "correlation")


def dashboard_worst_industries(fact: DataFrame, work: DataFrame, top: int = 10) -> DataFrame:
    grouped = reaggregate(by_work(fact, work), ["industry"])
    out = finish(grouped, ["industry"], ["avg_wellbeing"])
    order = [F.col("avg_wellbeing").asc(), F.col("industry").asc_nulls_last()]
    return ranked(out.orderBy(*order).limit(top), order).select("position", "industry", "n", "avg_wellbeing")


def approx_wellbeing_quantiles(fact: DataFrame, work: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of the wellbeing index per work mode from a mergeable quantile sketch.

    The sketch's rank error is at most n / accuracy per group.
    """
    joined = fact.select("work_id", "wellbeing_index").join(
        work.select("work_id", "work_mode"), "work_id")
    q = F.percentile_approx("wellbeing_index", [0.25, 0.5, 0.75], accuracy)
    grouped = joined.groupBy("work_mode").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return grouped.select("work_mode", "n", *[F.col("_q")[i].alias(name) for i, name in
                                              enumerate(("p25", "p50", "p75"))])


def approx_distinct_employees(fact: DataFrame, work: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct pseudonyms per work mode (never above n)."""
    joined = fact.select("work_id", "employee_id").join(
        work.select("work_id", "work_mode"), "work_id")
    grouped = joined.groupBy("work_mode").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("employee_id", rsd).alias("_d"))
    return grouped.select("work_mode", "n", F.least(F.col("_d"), F.col("n")).cast("bigint").alias("distinct_employees"))
