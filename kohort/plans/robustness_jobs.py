"""Checks on the study's hazard models: constant effects, groups made comparable by weighting, and places left out of the fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kohort.operators import cox as cx
from kohort.operators import episodes as ep
from kohort.operators import linkage as lk
from kohort.operators.concordance import concordance_index
from kohort.operators.logistic import fit_logistic
from kohort.operators.lookups import collect_lookup
from kohort.plans.analysis_jobs import MODEL_TERMS, frame
from kohort.sources.extracts import Tables
from kohort.sources.storage import written

VACCINES_FROM = "2020-12-21"


def cox_proportionality_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether the hazard ratios of sex, ICU admission and age stay constant over follow-up, per term and for all three."""
    rows = frame(spark, root).select("time", "event", *[F.col(c).alias(term) for term, c in MODEL_TERMS.items()])
    models = cx.cox(rows, "time", "event", list(MODEL_TERMS))
    tests = cx.proportionality_tests(rows, models, "time", "event")
    return tests.select("term", "chisq", "dof", F.round("p_value", 6).alias("p_value"))


def overlap_weighted_mortality(spark: SparkSession, root: str) -> DataFrame:
    """Mortality of vaccinated and unvaccinated patients, plain and with overlap weights.

    A patient weighs as much as the probability of being in the other group, given
    sex, age and admission date.  Both groups then have the same weighted mean of each.
    Patients of unknown sex are counted, but have no weight.
    """
    t = Tables(spark, root)
    stays = ep.with_patient_facts(ep.index_stays(t.admissions, t.patients, payload=ep.INDEX_KEYS), t.patients.distinct())
    stays = stays.filter((F.col("admission_date") >= F.lit(VACCINES_FROM).cast("date")) & F.col("birth_date").isNotNull() & F.col("discharge_date").isNotNull())
    rows = lk.count_prior_doses(ep.outcome_window(stays), t.vaccinations).select(
        "vaccinated", "sex", F.col("hospital_outcome").alias("died"),
        (F.datediff("admission_date", "birth_date") / 365.25).alias("age"), F.unix_date("admission_date").alias("day"),
    ).persist()
    p = fit_logistic(rows, "vaccinated", ["sex", "age", "day"])
    weighted = rows.withColumn("weight", F.when(F.col("vaccinated") == 1, 1 - p).otherwise(p))
    mean = lambda c: F.try_divide(F.sum(F.col("weight") * F.col(c)), F.sum("weight"))
    return weighted.groupBy("vaccinated").agg(
        F.count("*").alias("patients"), F.sum("died").alias("deaths"), F.avg("died").alias("mortality"), mean("age").alias("weighted_age"), mean("died").alias("weighted_mortality")
    )


def left_out_forecasts(rows: DataFrame, group: str, time: str, event: str, covariates: list[str]) -> DataFrame:
    """Per group: rows, events, the events that a hazards model of all other groups expects, and how well it ranks the rows.

    Rows are first counted per group, day, event and covariates.  A group's model takes the
    counts of all others; all models are fitted in the same passes.  ``expected`` and ``c``
    are NULL where the other groups' likelihood has no maximum.
    """
    counts = written(rows.groupBy(group, time, event, *covariates).agg(F.count("*").alias("n")), "left-out-counts")
    out = counts.groupBy(group).agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col(event)).alias("events"))
    groups = F.array(*[F.lit(r[group]) for r in collect_lookup(out)]).cast("array<string>")
    others = counts.withColumn("without", F.explode(F.array_remove(groups, F.col(group))))
    models = cx.fit_cox(cx.compress_design(others, time, event, covariates, model="without", count="n"), covariates)
    models = {key: m for key, m in models.items() if m.has_optimum}
    hazard = cx.baseline_hazard_by_model(others.withColumn("all", F.lit(0)), models, time, event, covariates, "all", "without", count="n")
    own = cx.with_predictor(counts, models, covariates, group)
    days = own.groupBy(group, time).agg(F.sum(F.col("n") * F.col("__risk")).alias("risk"))
    past = Window.partitionBy(group).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    curve = hazard.select(F.col("model").alias(group), F.col("time").alias(time), "cum_hazard")
    met = days.join(curve, [group, time], "full").withColumn("so_far", F.coalesce(F.last("cum_hazard", ignorenulls=True).over(past), F.lit(0.0)))
    expected = met.groupBy(group).agg(F.sum(F.col("risk") * F.col("so_far")).alias("expected"))
    ranked = concordance_index(own, time, event, "__risk", by=group, count="n").select(group, "c")
    return out.join(expected, group, "left").join(ranked, group, "left")


def cross_province_validation(spark: SparkSession, root: str) -> DataFrame:
    """How well the hazards model forecasts and ranks the deaths of a province whose stays took no part in the fit."""
    t = Tables(spark, root)
    stays = lk.attach_facility(lk.canonical_center(frame(spark, root), t.hospital_aliases), t.hospitals)
    rows = stays.withColumnRenamed("hospital_province", "province").filter("age IS NOT NULL AND province IS NOT NULL")
    return left_out_forecasts(rows, "province", "time", "event", list(MODEL_TERMS.values()))
