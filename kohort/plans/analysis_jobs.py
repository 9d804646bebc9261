"""Jobs over the per-stay survival frame: descriptive tables, tests, curves and hazards models.

The frame is one row per stay of a known patient with a valid date span:
``event`` is a death from admission to 30 days after discharge, ``time`` the
days to it (or the stay plus 30 days).  Every job has the signature
``job(spark, root) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from kohort.operators import cox as cx
from kohort.operators import describe as ds
from kohort.operators import linkage as lk
from kohort.operators import quality as qa
from kohort.operators import significance as sg
from kohort.operators import survival as sv
from kohort.operators.concordance import concordance_index as _concordance
from kohort.operators.outliers import trim_report
from kohort.plans.cohort_jobs import ELIGIBILITY_GROUPS, eligibility_membership
from kohort.sources import storage
from kohort.sources.extracts import Tables
from kohort.operators.episodes import survival_frame

SURVIVAL_DAYS = (7, 14, 30, 60, 90)
RISK_BREAKS = (0, 15, 30, 45, 60, 75, 90)
MODEL_TERMS = {"female": "sex_code", "icu": "icu_flag", "age": "age"}


def frame(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return survival_frame(t.admissions, t.patients)


# ----------------------------------------------------------------------------- shares and cross tables


def _wave_frame(t: Tables) -> DataFrame:
    f = survival_frame(t.admissions, t.patients)
    return lk.with_wave(f, t.waves).filter(F.col("wave") != "Unknown")


def mortality_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Deaths and survivors within each wave, counts and percent, zeros included."""
    t = Tables(spark, root)
    out = qa.crosstab_percent(_wave_frame(t), "wave", "event", lk.wave_labels(t.waves), [0, 1], decimals=3)
    return out.select("wave", "event", "rows", "pct")


def vaccination_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Vaccinated (a dose more than 14 days before admission) and unvaccinated stays per wave."""
    t = Tables(spark, root)
    f = lk.count_prior_doses(_wave_frame(t), t.vaccinations)
    out = qa.crosstab_percent(f, "wave", "vaccinated", lk.wave_labels(t.waves), [0, 1], decimals=3)
    return out.select("wave", "vaccinated", "rows", "pct")


def outcome_level_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of frame rows per outcome."""
    return qa.level_shares(frame(spark, root), "event", decimals=2).select("event", "rows", "pct")


# ----------------------------------------------------------------------------- descriptive


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of follow-up time and age by outcome and overall."""
    return ds.describe_numeric(frame(spark, root), ["time", "age"], "event")


def stratified_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Follow-up time in 30 bins over each outcome group's own range."""
    return ds.stratified_histogram(frame(spark, root), "time", "event", bins=30)


def density_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of follow-up time per outcome on a 100-point grid."""
    return ds.density_by_group(frame(spark, root), "time", "event", grid=100)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct, mode and moments of the frame's numeric fields."""
    return ds.profile_columns(frame(spark, root), ["time", "event", "age", "icu_flag", "sex_code"])


def categorical_summary(spark: SparkSession, root: str) -> DataFrame:
    """Levels of sex and ICU admission by outcome and overall."""
    return ds.categorical_summary(frame(spark, root), ["sex_code", "icu_flag"], "event")


def continuous_summary(spark: SparkSession, root: str) -> DataFrame:
    """Median and quartiles of age and follow-up time by outcome and overall."""
    return ds.continuous_summary(frame(spark, root), ["age", "time"], "event")


def chi_square_test(spark: SparkSession, root: str) -> DataFrame:
    """Association of sex and ICU admission with the outcome."""
    return sg.chi_square_test(frame(spark, root), ["sex_code", "icu_flag"], "event")


def kruskal_wallis_test(spark: SparkSession, root: str) -> DataFrame:
    """Rank test of age across outcome groups."""
    return sg.kruskal_wallis_test(frame(spark, root), "age", "event")


def ks_normality_test(spark: SparkSession, root: str) -> DataFrame:
    """Distance of raw time and age to the standard normal."""
    return sg.ks_normality_test(frame(spark, root), ["time", "age"])


def trim_followup_tail(spark: SparkSession, root: str) -> DataFrame:
    """Limit at the 99.5th percentile of follow-up and the rows it removes."""
    return trim_report(frame(spark, root), "time", 99.5)


# ----------------------------------------------------------------------------- survival curves


def kaplan_meier(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier curve by sex with Greenwood error and log-scale interval."""
    return sv.kaplan_meier(frame(spark, root), "time", "event", "sex_code")


def survival_at_days(spark: SparkSession, root: str) -> DataFrame:
    """At risk, events and survival by sex on days 7, 14, 30, 60 and 90."""
    return sv.survival_at(frame(spark, root), "time", "event", "sex_code", SURVIVAL_DAYS).select(
        "sex_code", "day", "n_risk", "events", "surv"
    )


def logrank_test(spark: SparkSession, root: str) -> DataFrame:
    """Log-rank comparison of survival between the sexes."""
    return sv.logrank_test(frame(spark, root), "time", "event", "sex_code", [0, 1])


def risk_table(spark: SparkSession, root: str) -> DataFrame:
    """Numbers at risk by sex at days 0 to 90 in steps of 15."""
    return sv.risk_table(frame(spark, root), "time", "sex_code", RISK_BREAKS)


# ----------------------------------------------------------------------------- hazards models


def _model_frame(spark: SparkSession, root: str) -> DataFrame:
    return frame(spark, root).filter(F.col("age").isNotNull())


def _fit_main(spark, root):
    f = _model_frame(spark, root)
    return cx.cox(f, "time", "event", list(MODEL_TERMS.values()))


def cox_fit(spark: SparkSession, root: str) -> DataFrame:
    """Hazard ratios of sex (female), ICU admission and age with Wald intervals."""
    models = _fit_main(spark, root)
    labels = {v: k for k, v in MODEL_TERMS.items()}
    return cx.hazard_ratio_report(spark, models, labels=labels).select(
        "term", "coef", "hr", "se", "z", "p_value", "lower", "upper", "effect"
    )


def cox_model_tests(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood-ratio, Wald and score tests of the main model."""
    return cx.model_tests(spark, _fit_main(spark, root)).select("n", "events", "lr", "lr_p", "wald", "wald_p", "score", "score_p")


def concordance_index(spark: SparkSession, root: str) -> DataFrame:
    """Harrell's C of age as a risk score."""
    return _concordance(_model_frame(spark, root), "time", "event", "age")


STRATIFIED_TERMS = ["icu_flag", "age"]


def _fit_stratified(spark, root):
    f = _model_frame(spark, root)
    return f, cx.cox(f, "time", "event", STRATIFIED_TERMS, strata="sex_code")[0]


def cox_stratified(spark: SparkSession, root: str) -> DataFrame:
    """ICU and age hazard ratios with a separate baseline hazard per sex."""
    _, m = _fit_stratified(spark, root)
    labels = {"icu_flag": "icu", "age": "age"}
    return cx.hazard_ratio_report(spark, {0: m}, labels=labels).select("term", "coef", "hr", "se", "p_value", "lower", "upper")


def _stratified_hazard(spark, root):
    f, m = _fit_stratified(spark, root)
    return f, m, cx.baseline_hazard(f, m, "time", "event", STRATIFIED_TERMS, strata="sex_code")


def baseline_hazard(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative baseline hazard per sex at each death day (Efron increments)."""
    _, _, h = _stratified_hazard(spark, root)
    return h.select(F.col("stratum").cast("int").alias("sex_code"), "time", "cum_hazard")


def adjusted_survival(spark: SparkSession, root: str) -> DataFrame:
    """Covariate-adjusted survival per sex up to day 90, averaged over every frame row."""
    f, m, h = _stratified_hazard(spark, root)
    curve = cx.adjusted_survival(f, m, h, STRATIFIED_TERMS, horizon=90)
    return curve.select(F.col("stratum").cast("int").alias("sex_code"), "time", "surv")


def cox_by_subgroup(spark: SparkSession, root: str) -> DataFrame:
    """The main model refitted within each vaccination-eligibility subgroup, all fitted in one pass per step."""
    f = eligibility_membership(_model_frame(spark, root), ELIGIBILITY_GROUPS)
    models = cx.cox(f, "time", "event", list(MODEL_TERMS.values()), model="min_age")
    labels = {v: k for k, v in MODEL_TERMS.items()}
    rep = cx.hazard_ratio_report(spark, models, labels=labels)
    return rep.select(
        F.col("model").cast("int").alias("min_age"), "term", "n", "events", "coef", "hr", "se", "p_value"
    )


# ----------------------------------------------------------------------------- export


EXPORT_SCHEMA = StructType(
    [StructField("stay_id", LongType()), StructField("patient_id", StringType()), StructField("time", IntegerType()), StructField("event", IntegerType())]
)


def export_analysis_frame(spark: SparkSession, root: str) -> DataFrame:
    """Write the frame as quoted delimited text and return what reads back from the file."""
    f = frame(spark, root).select(*[F.col(x.name).cast(x.dataType).alias(x.name) for x in EXPORT_SCHEMA.fields])
    path = storage.new_output_path(spark, "analysis-frame")
    storage.export_table(f, path)
    return storage.read_exported(spark, path, EXPORT_SCHEMA)


def column_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of the frame's numeric fields (pairwise complete rows)."""
    return ds.correlation_matrix(frame(spark, root), ["time", "event", "age", "icu_flag", "sex_code"])


def subgroup_sanity(spark: SparkSession, root: str) -> DataFrame:
    """Per eligibility subgroup of the frame: rows, first and last admission, missing dates and hospitals."""
    f = eligibility_membership(frame(spark, root).filter(F.col("age").isNotNull()), ELIGIBILITY_GROUPS)
    out = qa.cohort_sanity(f.withColumn("min_age", F.col("min_age").cast("string")), "min_age", "admission_date", "discharge_date", "center")
    return out
