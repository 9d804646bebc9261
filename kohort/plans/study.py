"""End-to-end study jobs: cohort build, analysis frame, models, labs, staging.

``build_cohort`` turns the raw extracts into one analysis row per adult
patient's last stay; ``prepare_survival_frame`` turns that cohort into the
censored analysis table of waves 3 onwards; the model jobs fit hazards models
on it.  All jobs have the signature ``job(spark, root) -> DataFrame``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kohort.operators import cox as cx
from kohort.operators import describe as ds
from kohort.operators import episodes as ep
from kohort.operators import labs as lb
from kohort.operators import linkage as lk
from kohort.operators import quality as qa
from kohort.operators import significance as sg
from kohort.operators.design import treatment_contrasts
from kohort.operators.impute import iterative_impute as _impute
from kohort.operators.lookups import maybe_broadcast
from kohort.operators.outliers import clip_limits, trim_upper_tail, winsorize
from kohort.operators.percentiles import exact_percentiles
from kohort.plans.cohort_jobs import ELIGIBILITY_GROUPS, PRE_VACCINE_WAVES, eligibility_membership, typed_labs
from kohort.sources import storage
from kohort.sources.extracts import EXTRACTS, SCHEMAS, Tables

# Reference levels first: the first level of each categorical covariate is the baseline of its contrasts.
CENTER_TYPES = ["County Hospital", "Regional Hospital", "Specialty Hospital"]
PROTECTION_LEVELS = ["Unprotected", "Protected", "Incomplete"]
COVERAGE_MAX_MISSING_PCT = 50.0


# ----------------------------------------------------------------------------- cohort


def cohort(t: Tables, with_labs: bool = False, max_missing_pct: float = COVERAGE_MAX_MISSING_PCT, stages: dict | None = None) -> DataFrame:
    """Raw extracts to one row per eligible patient's index stay.

    Steps: distinct extracts; last stay per patient with the readmission flag;
    province; hospitals where more than ``max_missing_pct`` percent of patients
    lack any chronic-condition record are dropped; age; comorbidity flags;
    wave; outcome window; length of stay; eligibility (adult, non-negative
    stay, admission and outcome present); prior doses; alias-normalised
    hospital type (stays of unknown hospitals are lost, as reported by
    ``hospital_type_losses``).  With ``with_labs`` the admission labs are added
    wide, and stays without any are left out.  When ``stages`` is given,
    the table after each step is recorded in it under the step's name.
    """
    stages = {} if stages is None else stages
    # dealt by patient, as the joins need it, before repeated rows are dropped
    patients = t.patients.repartition("patient_id").distinct()
    stages["linked_stays"] = ep.typed_admissions(t.admissions.distinct()).join(patients.select("patient_id"), "patient_id")
    # repeated rows change no last stay, only the count of stays; two branches read the index stays: keep them once
    idx = ep.index_stays(t.admissions, t.patients).drop("stays")
    idx = lk.map_province(idx, t.hospitals).persist(StorageLevel.MEMORY_AND_DISK)
    stages["last_stay_per_patient"] = idx
    coverage = qa.coverage_by_group(idx.select("patient_id", "center", "province"), t.chronic_conditions, "center", max_missing_pct)
    poorly_covered = maybe_broadcast(coverage.filter(F.col("dropped") == 1).select("center"))
    idx = idx.join(poorly_covered, "center", "left_anti")
    stages["hospitals_with_condition_records"] = idx
    idx = ep.with_patient_facts(idx, patients)
    idx = lk.with_comorbidity_flags(idx, t.chronic_conditions, t.condition_groups)
    idx = lk.assign_wave(idx, t.waves)
    idx = ep.length_of_stay(ep.outcome_window(idx))
    stages["death_window"] = idx
    idx = idx.filter(F.coalesce(F.col("age") >= 18, F.lit(False)))
    stages["adult"] = idx
    idx = idx.filter(F.coalesce(F.col("inpatient_days") >= 0, F.lit(False)))
    stages["stay_nonnegative"] = idx
    idx = idx.filter(F.col("admission_date").isNotNull() & F.col("hospital_outcome").isNotNull())
    stages["admission_and_outcome_present"] = idx
    idx = lk.count_prior_doses(idx, t.vaccinations)
    idx = lk.canonical_center(idx, t.hospital_aliases)
    idx = lk.attach_facility(idx, t.hospitals).withColumnRenamed("center_type", "type_center")
    idx = idx.withColumn("province", F.col("hospital_province"))
    stages["known_hospital_type"] = idx
    if with_labs:
        panel = _admission_panel(t, idx)
        idx = idx.join(panel, ["patient_id", "stay_id"])
    return idx


def _admission_panel(t: Tables, idx: DataFrame) -> DataFrame:
    names = lb.lab_names(t.analytes)
    return lb.pivot_panel(lb.nearest_per_analyte(idx, typed_labs(t.lab_results, t.analytes)), names)


def _cohort_columns(df: DataFrame) -> DataFrame:
    fixed = [
        "patient_id", "stay_id", "center", "province", "type_center", "sex", "age", "icu", "icu_days_last",
        "admission_date", "discharge_date", "death_date", "hospital_outcome", "inpatient_days", "delta_days_death",
        "recurrent", "num_shots", "vaccinated", "wave",
    ]

    def family(prefix):
        return sorted(c for c in df.columns if c.startswith(prefix))

    return df.select(*fixed, *family("wave_"), *family("pmhx_"), *family("lab_"))


def cohort_table(t: Tables) -> DataFrame:
    """The cohort's fixed columns, then its families of flags."""
    return _cohort_columns(cohort(t))


def build_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The analysis cohort without laboratory values."""
    return cohort_table(Tables(spark, root))


def build_cohort_with_labs(spark: SparkSession, root: str) -> DataFrame:
    """The cohort with admission labs, clipped to their central 95% and imputed."""
    t = Tables(spark, root)
    return _imputed_labs(_cohort_columns(cohort(t, with_labs=True)))


def _imputed_labs(df: DataFrame) -> DataFrame:
    """Lab columns clipped to their central 95%, then imputed; ``df`` is written first, since each step reads it again."""
    df = storage.written(df, "admission-labs")
    labs = [c for c in df.columns if c.startswith("lab_")]
    return _impute(winsorize(df, clip_limits(df, labs)), labs, max_iter=10)


# ----------------------------------------------------------------------------- analysis frame


def survival_table(cohort_df: DataFrame, tail_pct: float = 99.5, tail_days: int = 30) -> DataFrame:
    """Cohort to analysis table: waves 3 onwards, vaccinated flag, follow-up, upper tail trimmed.

    The rows before the trim are kept in memory, since the limit and the table both read them.
    """
    f = cohort_df.filter(~F.col("wave").isin(*PRE_VACCINE_WAVES) & (F.col("wave") != "Unknown"))
    f = f.drop(*[f"wave_{w}" for w in PRE_VACCINE_WAVES])
    died = F.col("hospital_outcome") == 1
    f = f.withColumn("vaccinated", (F.col("num_shots") > 0).cast("int"))
    f = f.withColumn("death_date", F.when(died, F.col("death_date"))).withColumn("delta_days_death", F.when(died, F.col("delta_days_death")))
    f = f.withColumn("followup_days", F.coalesce(F.col("delta_days_death"), F.col("inpatient_days") + tail_days))
    kept, _ = trim_upper_tail(f.persist(), "followup_days", tail_pct)
    return kept


def analysis_table(spark: SparkSession, root: str) -> DataFrame:
    """The trimmed analysis table, read from the rows that :func:`survival_table` keeps in memory (and can recompute)."""
    return survival_table(build_cohort(spark, root))


def prepare_survival_frame(spark: SparkSession, root: str) -> DataFrame:
    """Build, trim and write the analysis table; returns the table as written."""
    frame = survival_table(build_cohort(spark, root))
    path = storage.new_output_path(spark, "survival-frame")
    frame.write.parquet(path)
    return spark.read.parquet(path)


def model_covariates(frame: DataFrame, exposure: list[str]) -> tuple[DataFrame, list[str]]:
    """Exposure terms, then sex, age, ICU, hospital-type contrasts and history flags (non-constant ones)."""
    frame, types = treatment_contrasts(frame, "type_center", CENTER_TYPES)
    terms = [*exposure, "sex", "age", "icu", *types, *sorted(c for c in frame.columns if c.startswith("pmhx_"))]
    spread = frame.agg(*[(F.max(c) - F.min(c)).alias(c) for c in terms]).first()
    return frame, [c for c in terms if spread[c] not in (None, 0, 0.0)]


def protection_frame(t: Tables, frame: DataFrame) -> DataFrame:
    status = lk.protection_status(frame.select("patient_id", "admission_date"), t.vaccinations).select("patient_id", "status")
    f = frame.join(status, "patient_id")
    f, _ = treatment_contrasts(f, "status", PROTECTION_LEVELS)
    return f.persist()


def protection_results(t: Tables, frame: DataFrame, horizon: int = 90) -> DataFrame:
    """Hazard ratios of the protection levels, one row per term, and adjusted survival per level, one row per day."""
    f = protection_frame(t, frame)
    return _protection_report(f).unionByName(_protection_curves(f, horizon), allowMissingColumns=True)


def _protection_report(f: DataFrame) -> DataFrame:
    f, terms = model_covariates(f, [c for c in f.columns if c.startswith("status_")])
    return cx.hazard_ratio_report(f.sparkSession, cx.cox(f, "followup_days", "hospital_outcome", terms)).drop("model")


def _protection_curves(f: DataFrame, horizon: int) -> DataFrame:
    f, terms = model_covariates(f, [])
    m = cx.cox(f, "followup_days", "hospital_outcome", terms, strata="status")[0]
    h = cx.baseline_hazard(f, m, "followup_days", "hospital_outcome", terms, strata="status")
    return cx.adjusted_survival(f, m, h, terms, horizon=horizon).withColumnRenamed("stratum", "status")


def protection_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Hazard ratios of Protected and Incomplete against Unprotected, adjusted for the study covariates, and the levels' survival curves."""
    return protection_results(Tables(spark, root), analysis_table(spark, root))


def protection_survival_curves(spark: SparkSession, root: str, horizon: int = 90) -> DataFrame:
    """Adjusted survival per protection level: a model stratified by level, averaged over the cohort."""
    return _protection_curves(protection_frame(Tables(spark, root), analysis_table(spark, root)), horizon)


def subgroup_results(frame: DataFrame, alpha: float = 0.05, horizon: int = 90) -> DataFrame:
    """Full and refined model of each eligibility subgroup, one row per term, and its survival by vaccination, one row per day.

    Each subgroup drops the history flags with p >= ``alpha`` in its own full model and
    is refitted; the ``refined_`` columns of dropped terms are NULL.  The curves come from the
    refined terms, with a baseline hazard for each vaccination status.  All subgroups
    are fitted in the same passes.
    """
    time, died, group = "followup_days", "hospital_outcome", "min_age"
    f, terms = model_covariates(eligibility_membership(frame, ELIGIBILITY_GROUPS), ["vaccinated"])
    f = f.select(group, time, died, "vaccinated", *[c for c in terms if c != "vaccinated"]).persist()
    design = cx.compress_design(f, time, died, terms, model=group).persist()
    full = cx.fit_cox(design, terms)
    kept = {k: [t for t, p in zip(terms, cx.normal_two_sided(m.coef / m.se)) if p < alpha or not t.startswith("pmhx_")] for k, m in full.items()}
    refined = cx.fit_cox(design, terms, active_terms=kept)
    values = ["coef", "hr", "p_value", "lower", "upper", "effect"]
    short = cx.hazard_ratio_report(f.sparkSession, refined).select("model", "term", *[F.col(c).alias(f"refined_{c}") for c in values])
    report = cx.hazard_ratio_report(f.sparkSession, full).join(short, ["model", "term"], "left").withColumn(group, F.col("model").cast("int")).drop("model")
    rest = [t for t in terms if t != "vaccinated"]
    models = cx.cox(f, time, died, rest, strata="vaccinated", model=group, active_terms=kept)
    hazard = cx.baseline_hazard_by_model(f, models, time, died, rest, strata="vaccinated", model=group)
    curves = cx.adjusted_survival_by_model(f, models, hazard, rest, model=group, horizon=horizon)
    curves = curves.select(F.col("model").cast("int").alias(group), F.col("stratum").alias("vaccinated"), "time", "surv")
    return report.unionByName(curves, allowMissingColumns=True)


def subgroup_survival_study(spark: SparkSession, root: str) -> DataFrame:
    """Vaccination hazard ratios and survival curves within each age and eligibility-date subgroup, each with its own refined model."""
    return subgroup_results(analysis_table(spark, root))


def cox_refine(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Full model with labs, then one pruning pass: labs with p >= alpha are removed and the model refitted."""
    t = Tables(spark, root)
    c = _imputed_labs(_cohort_columns(cohort(t, with_labs=True)))
    labs = [x for x in c.columns if x.startswith("lab_")]
    frame = survival_table(c).persist()
    frame, base = model_covariates(frame, ["vaccinated"])
    spread = frame.agg(*[(F.max(x) - F.min(x)).alias(x) for x in labs]).first()
    lab_terms = [x for x in labs if spread[x] not in (None, 0, 0.0)]
    full = cx.cox(frame, "followup_days", "hospital_outcome", base + lab_terms)[0]
    p = dict(zip(full.terms, cx.normal_two_sided(full.coef / full.se)))
    keep = base + [x for x in lab_terms if p[x] < alpha]
    refined = cx.cox(frame, "followup_days", "hospital_outcome", keep)[0]
    a = cx.hazard_ratio_report(spark, {"full": full})
    b = cx.hazard_ratio_report(spark, {"refined": refined})
    removed = spark.createDataFrame([(x,) for x in lab_terms if x not in keep] or [("",)], "term string").filter("term <> ''")
    out = a.unionByName(b).join(removed.withColumn("removed", F.lit(1)), "term", "left").fillna(0, subset=["removed"])
    return out


# ----------------------------------------------------------------------------- baseline table


def table_one(spark: SparkSession, root: str) -> DataFrame:
    """Baseline characteristics by outcome: n, missing, overall and per-group cells with p-values."""
    frame = analysis_table(spark, root)
    binary = ["sex", "icu", "vaccinated", *sorted(c for c in frame.columns if c.startswith("pmhx_"))]
    categorical = ["type_center", "wave"]
    nonnormal = ["age", "followup_days"]
    return baseline_table(frame, "hospital_outcome", binary, categorical, nonnormal)


def _fmt_p(col):
    return F.when(col < 0.001, F.lit("<0.001")).otherwise(F.format_string("%.3f", F.round(col, 3)))


def baseline_table(frame: DataFrame, by: str, binary: list[str], categorical: list[str], nonnormal: list[str], groups=("0", "1")) -> DataFrame:
    """The formatted table: binary flags show the "1" level only, p from chi-square (Fisher when small) or Kruskal-Wallis."""
    # one pass reduces every categorical variable to counts; cells and tests all read that small table
    counts = (
        ds.to_long(frame, binary + categorical, by, value_type="string")
        .filter(F.col("value").isNotNull() & F.col("grp").isNotNull())
        .groupBy("variable", "value", "grp").agg(F.count(F.lit(1)).alias("n"))
        .persist()
    )
    cat = ds.categorical_from_counts(counts, groups=groups)
    cat = cat.filter(~F.col("variable").isin(*binary) | (F.col("level") == "1"))
    cat = cat.withColumn("cell", F.concat(F.col("n").cast("string"), F.lit(" ("), F.format_string("%.1f", F.col("pct")), F.lit(")")))
    cont = ds.continuous_summary(frame, nonnormal, by).withColumn("level", F.lit(""))
    missing = ds.to_long(frame, binary + categorical + nonnormal, value_type="string").groupBy("variable").agg(
        F.count(F.when(F.col("value").isNull(), 1)).alias("missing")
    )
    cells = cat.select("variable", "level", "grp", "cell").unionByName(cont.select("variable", "level", "grp", "cell"))
    wide = cells.groupBy("variable", "level").pivot("grp", [*groups, ds.OVERALL]).agg(F.first("cell"))
    pv = sg.chi_square_from_counts(counts.filter(F.col("variable").isin(*binary)), groups=groups).select("variable", "p_value")
    pv = pv.unionByName(sg.chi_square_rc_from_counts(counts.filter(F.col("variable").isin(*categorical))).select("variable", "p_value"))
    for c in nonnormal:
        pv = pv.unionByName(sg.kruskal_wallis_test(frame, c, by).select("variable", "p_value"))
    counts = frame.groupBy(F.col(by).cast("string").alias("grp")).agg(F.count(F.lit(1)).cast("string").alias("cell"))
    body = wide.join(missing, "variable", "left").join(pv, "variable", "left")
    body = body.select(
        "variable", "level", F.col("missing").cast("long"), F.col(ds.OVERALL).alias("overall"),
        *[F.col(g).alias(f"group_{g}") for g in groups], _fmt_p(F.col("p_value")).alias("p_value"),
    )
    n_line = counts.groupBy().agg(
        *[F.max(F.when(F.col("grp") == g, F.col("cell"))).alias(f"group_{g}") for g in groups],
        F.sum(F.col("cell").cast("long")).cast("string").alias("overall"),
    ).select(
        F.lit("n").alias("variable"), F.lit("").alias("level"), F.lit(None).cast("long").alias("missing"), "overall",
        *[f"group_{g}" for g in groups], F.lit(None).cast("string").alias("p_value"),
    )
    return n_line.unionByName(body)


# ----------------------------------------------------------------------------- laboratory


def _index_and_labs(t: Tables):
    idx = ep.index_stays(t.admissions, t.patients, payload=ep.INDEX_KEYS).select("patient_id", "stay_id", "admission_date")
    return idx, typed_labs(t.lab_results, t.analytes)


def nearest_labs(spark: SparkSession, root: str) -> DataFrame:
    """Draws nearest each index admission: all of the admission day, else the single nearest draw."""
    t = Tables(spark, root)
    idx, labs = _index_and_labs(t)
    return lb.nearest_draws(idx, labs).select("patient_id", "stay_id", "draw_date", "lab_name", "value")


def _per_analyte(t: Tables) -> DataFrame:
    idx, labs = _index_and_labs(t)
    return lb.nearest_per_analyte(idx, labs)


def lab_panel_wide(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per index stay, each analyte taken from its own nearest draw."""
    return lab_panel(Tables(spark, root))


def lab_panel(t: Tables) -> DataFrame:
    return lb.pivot_panel(_per_analyte(t), lb.lab_names(t.analytes))


def lab_clip_limits(spark: SparkSession, root: str, coverage: float = 0.95) -> DataFrame:
    """Per analyte: patients with a value and the 2.5th and 97.5th percentiles of those values."""
    lo, hi = (1 - coverage) / 2, 1 - (1 - coverage) / 2
    limits = exact_percentiles(_per_analyte(Tables(spark, root)), [lo, hi], by="lab_name")
    return limits.select("lab_name", "n", F.col("percentiles")[0].alias("lower"), F.col("percentiles")[1].alias("upper"))


def lab_value_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each analyte over the whole extract (rank error about 1/accuracy)."""
    t = Tables(spark, root)
    v = typed_labs(t.lab_results.distinct(), t.analytes).filter(F.col("lab_name").isNotNull() & F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return v.groupBy("lab_name").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "lab_name", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95")
    )


def iterative_impute(spark: SparkSession, root: str) -> DataFrame:
    """Admission lab panel of the index stays with gaps filled by chained Bayesian ridge regressions."""
    return _imputed_labs(lab_panel_wide(spark, root))


# ----------------------------------------------------------------------------- episodes and staging


def resolve_episode_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Stays after resolving back-to-back or overlapping pairs of one patient."""
    t = Tables(spark, root)
    return ep.resolve_episode_pairs(t.admissions, t.patients)


def stage_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Stage each extract once as distinct rows under the shared folder; reruns reuse complete copies."""
    t = Tables(spark, root)
    parts = []
    for name in EXTRACTS:
        raw = getattr(t, name)
        staged, _ = storage.stage_table(spark, raw.distinct(), storage.staging_path(spark, root, name))
        staged = spark.read.schema(SCHEMAS[name]).parquet(storage.staging_path(spark, root, name))
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        kept = staged.agg(F.count(F.lit(1)).alias("n"))
        parts.append(read.select(F.lit(name).alias("table_name"), "rows_read").join(kept.withColumn("table_name", F.lit(name)), "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("n", "rows_staged")


def subgroup_adjusted_curves(spark: SparkSession, root: str, horizon: int = 90) -> DataFrame:
    """Adjusted survival by vaccination status within each eligibility subgroup, all subgroups fitted together."""
    frame = analysis_table(spark, root)
    f = eligibility_membership(frame, ELIGIBILITY_GROUPS)
    f, terms = model_covariates(f, [])
    f = f.persist()
    models = cx.cox(f, "followup_days", "hospital_outcome", terms, strata="vaccinated", model="min_age")
    h = cx.baseline_hazard_by_model(f, models, "followup_days", "hospital_outcome", terms, strata="vaccinated", model="min_age")
    curves = cx.adjusted_survival_by_model(f, models, h, terms, model="min_age", horizon=horizon)
    return curves.select(F.col("model").cast("int").alias("min_age"), F.col("stratum").alias("vaccinated"), "time", "surv")


def cohort_flow(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each step from linked stays to the trimmed analysis table: the numbers behind the flow chart."""
    t = Tables(spark, root)
    stages: dict = {}
    c = _cohort_columns(cohort(t, stages=stages))
    post = c.filter(~F.col("wave").isin(*PRE_VACCINE_WAVES) & (F.col("wave") != "Unknown"))
    stages["post_vaccine_waves"] = post
    stages["followup_tail_trimmed"] = survival_table(c)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(i).alias("step"), F.lit(name).alias("stage"), "rows") for i, (name, df) in enumerate(stages.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    prev = F.lag("rows").over(Window.partitionBy(F.lit(0)).orderBy("step"))
    return out.withColumn("removed", F.coalesce(prev - F.col("rows"), F.lit(0)).cast("long")).select("step", "stage", "removed", "rows")


def winsorized_lab_panel(spark: SparkSession, root: str, coverage: float = 0.95) -> DataFrame:
    """The admission lab panel with each analyte clipped to its central ``coverage`` share, before imputation."""
    panel = lab_panel_wide(spark, root)
    labs = [c for c in panel.columns if c.startswith("lab_")]
    return winsorize(panel, clip_limits(panel, labs, coverage))


def vaccination_hazard_ratios(spark: SparkSession, root: str) -> DataFrame:
    """The study model of death on vaccination, sex, age, ICU, hospital type and history flags: hazard ratios,
    intervals and effect labels, the numbers behind the forest plot."""
    f, terms = model_covariates(analysis_table(spark, root), ["vaccinated"])
    models = cx.cox(f, "followup_days", "hospital_outcome", terms)
    return cx.hazard_ratio_report(spark, models).drop("model")
