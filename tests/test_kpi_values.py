"""Every KPI of a star small enough to work out by hand."""

from statistics import correlation

import pytest

from wellmart.plans import kpis as K


@pytest.fixture(scope="module")
def star(spark):
    # A star made up for the test. One fact has no work profile, one no demographic row; some measures are null.
    facts = [("x", 1, 1, 49, 5, 2, 4, 4.25, True), ("x", 1, 2, 49, 4, 3, 2, 5.0, False), ("y", 2, 1, 50, 1, 5, 5, 9.0, True),
             ("x", 3, 2, 50, 2, 4, 3, 7.12, False), ("w", 3, 3, 50, 2, None, 4, 7.13, True), ("v", 99, 1, 49, 3, 3, 3, 6.0, None),
             ("z", 1, 0, 49, None, 1, 1, None, False)]
    return {
        "fact": spark.createDataFrame(facts, "employee_id string, work_id long, demographic_id long, time_id long, stress int, balance int, "
                                             "productivity int, wellbeing_index double, has_support boolean"),
        "work": spark.createDataFrame([(1, "Remote", "Mining", 38), (2, "Remote", "Fishing", 45), (3, "Hybrid", "Mining", None)],
                                      "work_id long, work_mode string, industry string, weekly_hours int"),
        "demographics": spark.createDataFrame([(1, "Female", "26-35"), (2, "Male", "26-35"), (3, "Other", "65+")],
                                              "demographic_id long, gender string, age_band string"),
        "time": spark.createDataFrame([(49, 2024, 1), (50, 2024, 2)], "time_id long, year int, month int"),
    }


FACT, WORK, PEOPLE, TIME = "fact", "work", "demographics", "time"

# Query, its tables and options, and its rows without regard to their order.
EXPECTED = [
    (K.kpi_global, [FACT], {}, [(6.42, 28.6, 42.9, 42.9, 7)]),
    (K.kpi_by_work_mode, [FACT, WORK], {}, [("Remote", 4, 6.08, 3.33, 2.75, 3.0, 50.0, 50.0), ("Hybrid", 2, 7.13, 2.0, 4.0, 3.5, 0.0, 50.0)]),
    (K.kpi_gender_gap, [FACT, WORK, PEOPLE], {}, [("Remote", "Female", 2, 6.63, 3.0), ("Remote", "Male", 1, 5.0, 4.0), ("Hybrid", "Male", 1, 7.12, 2.0)]),
    (K.gender_impact, [FACT, WORK, PEOPLE], {}, [("Hybrid", "Male", 1, 7.12, 2.0, 3.0, 1), ("Remote", "Male", 1, 5.0, 4.0, 2.0, 2),
                                                 ("Remote", "Female", 2, 6.63, 3.0, 4.5, 3)]),
    (K.work_mode_impact, [FACT, WORK], {}, [("Remote", 4, 6.08, 3.33, 2.75, 50.0, 1), ("Hybrid", 2, 7.13, 2.0, 4.0, 0.0, 2)]),
    (K.worst_remote_industries, [FACT, WORK], {"min_rows": 1}, [("Mining", 3, 4.63, 4.5, 66.7, 1), ("Fishing", 1, 9.0, 1.0, 0.0, 2)]),
    (K.worst_remote_industries, [FACT, WORK], {"min_rows": 2}, [("Mining", 3, 4.63, 4.5, 66.7, 1)]),
    (K.support_impact, [FACT, WORK], {}, [("Hybrid", False, 1, 7.12, 3.0, 0.0, 1), ("Hybrid", True, 1, 7.13, 4.0, 100.0, 2),
                                          ("Remote", False, 2, 5.0, 1.5, 0.0, 3), ("Remote", True, 2, 6.63, 4.5, 100.0, 4)]),
    (K.hours_band_impact, [FACT, WORK], {}, [("Hybrid", "5. Sin datos", 2, 7.13, 2.0, 1), ("Remote", "2. 36-40h (Normal)", 3, 4.63, 4.5, 2),
                                             ("Remote", "3. 41-45h (Extendido)", 1, 9.0, 1.0, 3)]),
    (K.hours_band_impact_known, [FACT, WORK], {}, [("Remote", "2. 36-40h (Full-time normal)", 3, 4.63, 4.5, 2.33, 1),
                                                   ("Remote", "3. 41-45h (Full-time más)", 1, 9.0, 1.0, 5.0, 2)]),
    (K.age_band_impact, [FACT, WORK, PEOPLE], {"min_rows": 1}, [("Hybrid", "26-35", 1, 7.12, 4.0, 2.0, 1), ("Hybrid", "65+", 1, 7.13, None, 2.0, 2),
                                                                ("Remote", "26-35", 3, 6.08, 3.33, 3.33, 3)]),
    (K.kpi_monthly_trend, [FACT, TIME], {}, [(2024, 1, 4, 5.08, 50.0, 25.0, 25.0), (2024, 2, 3, 7.75, 0.0, 66.7, 66.7)]),
    (K.dashboard_stress_by_mode, [FACT, WORK], {}, [("Remote", 4, 3.33), ("Hybrid", 2, 2.0)]),
    (K.dashboard_wellbeing_by_age, [FACT, PEOPLE], {}, [("26-35", 5, 6.27, 1), ("65+", 1, 7.13, 2)]),
    (K.dashboard_stress_industry_gender, [FACT, WORK, PEOPLE], {}, [("Mining", 4, 3.0, 5.0, 2.0), ("Fishing", 1, None, 1.0, None)]),
    (K.dashboard_worst_industries, [FACT, WORK], {}, [(1, "Mining", 5, 5.88), (2, "Fishing", 1, 9.0)]),
    (K.approx_wellbeing_quantiles, [FACT, WORK], {}, [("Remote", 4, 4.25, 5.0, 9.0), ("Hybrid", 2, 7.12, 7.12, 7.13)]),
    (K.approx_distinct_employees, [FACT, WORK], {}, [("Remote", 4, 3), ("Hybrid", 2, 2)]),
]


@pytest.mark.parametrize("query, tables, options, expected", EXPECTED, ids=lambda v: getattr(v, "__name__", ""))
def test_values(star, query, tables, options, expected):
    found = [tuple(row) for row in query(*(star[t] for t in tables), **options).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_scorecard(star):
    rows = [(r.kpi, r.value, r.met) for r in K.kpi_scorecard(star["fact"]).collect()]
    assert rows == [("avg_wellbeing", 6.42, False), ("high_stress_pct", 28.6, False), ("support_pct", 42.9, False),
                    ("sustained_productivity_pct", 42.9, False)]


def test_hours_and_wellbeing(star):
    rows = sorted(tuple(r) for r in K.dashboard_hours_vs_wellbeing(star["fact"], star["work"]).collect())
    assert [r[:3] for r in rows] == [(38, 3, 4.63), (45, 1, 9.0)]
    assert [r[3] for r in rows] == pytest.approx([correlation([38, 38, 45], [4.25, 5.0, 9.0])] * 2)
