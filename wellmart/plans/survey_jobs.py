"""Named jobs over the raw survey exports.

Each job takes a session and the folder holding the exports as Parquet tables
named ``remote_responses`` and ``tech_responses`` (the CSV readers in
``wellmart.sources.surveys`` produce the same cleaned frames from CSV files).
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmart.operators import conform as C
from wellmart.operators import dimensions as D
from wellmart.operators import facts as FT
from wellmart.operators import lookups as L
from wellmart.operators.numbering import number_first_appearance
from wellmart.operators.partitioning import spread
from wellmart.plans import export_changes as EC
from wellmart.plans import kpis as K
from wellmart.plans import prediction as P
from wellmart.plans import statistics as ST
from wellmart.session import materialize
from wellmart.sources import surveys as S

log = logging.getLogger(__name__)

REMOTE_TABLE = "remote_responses"
TECH_TABLE = "tech_responses"


def remote_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.scan_remote_survey(spark, S.table_path(base_dir, REMOTE_TABLE))


def tech_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.scan_tech_survey(spark, S.table_path(base_dir, TECH_TABLE))


def per_response(spark: SparkSession, base_dir: str,
                 columns: Callable[[DataFrame], list[Column]]) -> DataFrame:
    """One row per response of both surveys: dataset, response_id and ``columns(survey)``."""
    parts = []
    for name, survey in (("remote", remote_survey(spark, base_dir)), ("tech", tech_survey(spark, base_dir))):
        parts.append(survey.select(F.lit(name).alias("dataset"), F.col("response_id"), *columns(survey)))
    return parts[0].unionByName(parts[1])


def recoded_per_response(spark: SparkSession, base_dir: str, names: list[str]) -> DataFrame:
    """Conformed values ``names`` for every response of both surveys (unused columns are pruned)."""
    parts = []
    for name, survey in (("remote", remote_survey(spark, base_dir)), ("tech", tech_survey(spark, base_dir))):
        conformed = C.conform_survey(survey, with_pseudonym=False)
        parts.append(conformed.select(F.lit(name).alias("dataset"), "response_id", *names))
    return parts[0].unionByName(parts[1])


# Scans and extraction

def scan_remote_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """The remote export with missing cells as NULL and every other cell verbatim."""
    return remote_survey(spark, base_dir)


def scan_tech_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tech export, cleaned the same way."""
    return tech_survey(spark, base_dir)


def extract_surveys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of both exports, with a total row."""
    _, manifest = S.extract_surveys(spark, S.table_path(base_dir, REMOTE_TABLE), S.table_path(base_dir, TECH_TABLE))
    return manifest


# Per-response recoding rules over both surveys

def recode_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["gender"])


def band_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["age_band"])


def recode_company_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["company_size"])


def derive_work_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["work_mode"])


def derive_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["industry"])


def derive_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["role"])


def coerce_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["weekly_hours"])


def derive_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["region", "country"])


def parse_record_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_response(spark, base_dir, lambda s: [C.record_date(s).alias("record_date")])


def select_measure_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_response(spark, base_dir, lambda s: [c.alias(n) for n, c in C.measure_texts(s).items()])


def score_stress(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["stress"])


def score_productivity(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["productivity"])


def score_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["balance"])


def score_satisfaction(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["satisfaction"])


def wellbeing_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["stress", "balance", "productivity", "wellbeing_index"])


def flag_support(spark: SparkSession, base_dir: str) -> DataFrame:
    return recoded_per_response(spark, base_dir, ["has_support"])


def pseudonymize_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee pseudonyms from each row's position in its survey and its age text."""
    parts = [C.pseudonyms(survey).select(F.lit(name).alias("dataset"), "response_id", "employee_id")
             for name, survey in (("remote", remote_survey(spark, base_dir)), ("tech", tech_survey(spark, base_dir)))]
    return parts[0].unionByName(parts[1])


# Conformed tables, dimensions and facts

def recode_remote_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.conform_survey(remote_survey(spark, base_dir))


def recode_tech_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.conform_survey(tech_survey(spark, base_dir))


def distinct_with_surrogate_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (Region, Gender) cells of the remote export numbered by first appearance."""
    return number_first_appearance(remote_survey(spark, base_dir), ["Region", "Gender"], "response_id", "id")


def conformed_attributes(survey: DataFrame) -> DataFrame:
    """The recoded survey without pseudonyms, parted over the cluster, for jobs that group or store it."""
    return C.conform_survey(spread(survey, "response_id"), with_pseudonym=False)


def dim_work(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dim_work(conformed_attributes(remote_survey(spark, base_dir)))


def dim_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dim_demographics(conformed_attributes(remote_survey(spark, base_dir)))


def lookup_exact_key(spark: SparkSession, base_dir: str) -> DataFrame:
    attributes = materialize(conformed_attributes(remote_survey(spark, base_dir)).select("response_id", *D.WORK_ATTRS, *D.DEMOGRAPHIC_ATTRS), "conformed")
    work = materialize(D.dim_work(attributes), "dim-work")
    demographics = materialize(D.dim_demographics(attributes), "dim-demographics")
    keyed = L.attach_exact_key(attributes, work, D.WORK_ATTRS, "work_id")
    keyed = L.attach_exact_key(keyed, demographics, D.DEMOGRAPHIC_ATTRS, "demographic_id")
    return keyed.select("response_id", "work_id", "demographic_id")


def lookup_best_match(spark: SparkSession, base_dir: str) -> DataFrame:
    survey = remote_survey(spark, base_dir)
    attributes = materialize(conformed_attributes(survey).select("response_id", *D.WORK_ATTRS, *D.DEMOGRAPHIC_ATTRS), "conformed")
    work = materialize(D.dim_work(attributes), "dim-work")
    demographics = materialize(D.dim_demographics(attributes), "dim-demographics")
    probes = survey.select("response_id", *FT.raw_probe_columns(survey))
    return FT.best_match_keys(probes, work, demographics).select("response_id", "work_id", "demographic_id")


def lookup_support_key(spark: SparkSession, base_dir: str) -> DataFrame:
    survey = remote_survey(spark, base_dir)
    flagged = survey.select("response_id", C.has_support(survey).alias("has_support"))
    return L.attach_support_key(flagged, D.dim_support(spark)).select("response_id", "support_id")


def lookup_time_key(spark: SparkSession, base_dir: str) -> DataFrame:
    survey = remote_survey(spark, base_dir)
    dated = survey.select("response_id", C.record_date(survey).alias("record_date"))
    keyed = L.attach_time_keys(dated, D.dim_time(spark, 2024))
    return keyed.select("response_id", "time_id_exact", "time_id_reference")


def fact_wellbeing(spark: SparkSession, base_dir: str) -> DataFrame:
    star = FT.build_star(spark, remote_survey(spark, base_dir), keep_response_id=True)
    return star.fact_wellbeing


def fact_wellbeing_reference_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    star = FT.build_star(spark, remote_survey(spark, base_dir), keys="reference", keep_response_id=True)
    return star.fact_wellbeing


def fact_wellbeing_tech(spark: SparkSession, base_dir: str) -> DataFrame:
    star = FT.build_star(spark, tech_survey(spark, base_dir), keep_response_id=True)
    return star.fact_wellbeing


def work_mode_impact_from_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the work dimension and the facts' key from the remote export, then report wellbeing per work mode."""
    measures = ("stress", "balance", "productivity", "wellbeing_index", "has_support")
    rows = materialize(conformed_attributes(remote_survey(spark, base_dir)).select("response_id", *D.WORK_ATTRS, *measures), "conformed")
    work = materialize(D.dim_work(rows), "dim-work")
    facts = L.attach_exact_key(rows, work, D.WORK_ATTRS, "work_id").select("work_id", *measures)
    return K.work_mode_impact(facts, work)


# What new exports change

def survey_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export file of both surveys against all earlier ones, question by question."""
    parts = [EC.survey_drift(survey).select(F.lit(name).alias("dataset"), "*")
             for name, survey in (("remote", remote_survey(spark, base_dir)), ("tech", tech_survey(spark, base_dir)))]
    return parts[0].unionByName(parts[1])


def kpi_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the KPIs of each month moved as late responses arrived."""
    return EC.kpi_revisions(spread(remote_survey(spark, base_dir), "response_id"))


def weight_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights that give the responses the star's mix of genders and ages; the KPIs with and without them are logged."""
    measures = ("stress", "productivity", "wellbeing_index", "has_support")
    responses = materialize(conformed_attributes(remote_survey(spark, base_dir)).select("response_id", "gender", "age_band", *measures), "conformed")
    people = S.read_table(spark, base_dir, "mart_demographics").select("demographic_id", "gender", "age_band")
    weighted = ST.weight_responses(responses, S.read_table(spark, base_dir, "mart_fact").select("demographic_id").join(people, "demographic_id"))
    for row in ST.weighted_kpis(weighted).collect():
        log.info("%s: %s unweighted, %s weighted", row.kpi, row.unweighted, row.weighted)
    return weighted.select("response_id", "gender", "age_band", "weight")


# What answers foretell

def predict_treatment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that a tech respondent sought treatment, from all other answers and never from their own."""
    return P.predict_treatment(spread(tech_survey(spark, base_dir), "response_id"))
