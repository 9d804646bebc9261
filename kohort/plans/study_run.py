"""The whole study in one run: every result is written once, and a stopped run goes on where it ended.

Results build on each other.  Each is written before the next begins, so the raw
extracts are joined once and a lost executor or a stop costs at most one result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kohort.operators import cox as cx
from kohort.operators import linkage as lk
from kohort.operators import quality as qa
from kohort.operators.columns import frequency_table
from kohort.plans import study
from kohort.plans.baseline_table import WAVES, baseline_rows
from kohort.sources import storage
from kohort.sources.extracts import EXTRACTS, LOOKUPS, Tables

Results = dict[str, DataFrame]


def hazard_models(t: Tables, done: Results) -> Results:
    """The study model, fitted once: hazard ratios, global tests and whether effects stay constant."""
    frame, terms = study.model_covariates(done["analysis_table"], ["vaccinated"])
    models = cx.cox(frame, "followup_days", "hospital_outcome", terms)
    return {
        "hazard_ratios": cx.hazard_ratio_report(frame.sparkSession, models).drop("model"),
        "model_tests": cx.model_tests(frame.sparkSession, models).drop("model"),
        "proportionality": cx.proportionality_tests(frame, models, "followup_days", "hospital_outcome").drop("model"),
    }


def tables(t: Tables, done: Results) -> Results:
    """The baseline table, and mortality, vaccination and patients by wave and place."""
    frame = done["analysis_table"]
    by_wave = lambda column: qa.crosstab_percent(frame, "wave", column, list(WAVES), [0, 1], decimals=3)
    return {
        "baseline_table": baseline_rows(frame.withColumnRenamed("type_center", "center_type")),
        "mortality_by_wave": by_wave("hospital_outcome"),
        "vaccination_by_wave": by_wave("vaccinated"),
        "patients_by_hospital": frequency_table(frame, "center"),
        "patients_by_province": frequency_table(frame, "province"),
    }


STEPS: list[tuple[tuple[str, ...], Callable[[Tables, Results], Results]]] = [
    (("cohort",), lambda t, done: {"cohort": study.cohort_table(t)}),
    (("analysis_table",), lambda t, done: {"analysis_table": study.survival_table(done["cohort"])}),
    (("admission_labs",), lambda t, done: {"admission_labs": lk.align_annex(study.lab_panel(t), done["analysis_table"])}),
    (("baseline_table", "mortality_by_wave", "vaccination_by_wave", "patients_by_hospital", "patients_by_province"), tables),
    (("hazard_ratios", "model_tests", "proportionality"), hazard_models),
    (("protection",), lambda t, done: {"protection": study.protection_results(t, done["analysis_table"])}),
    (("subgroups",), lambda t, done: {"subgroups": study.subgroup_results(done["analysis_table"])}),
]


def extracts_version(spark: SparkSession, root: str) -> str:
    """A name that changes with the place, size or time of any extract file."""
    fs, folder = storage.file_system(spark, root)
    files = [s for s in fs.listStatus(folder) if s.getPath().getName().split(".")[0] in (*EXTRACTS, *LOOKUPS)]
    facts = sorted(f"{s.getPath()} {fs.getContentSummary(s.getPath()).getLength()} {s.getModificationTime()}" for s in files)
    return hashlib.sha1("\n".join(facts).encode()).hexdigest()[:16]


def run_study(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write every result that is not complete under ``path``, and list all: name, rows, whether an earlier run had it, and where it lies."""
    t, done, rows = Tables(spark, root), {}, []
    for names, build in STEPS:
        missing = [name for name in names if not storage.is_complete(spark, f"{path}/{name}")]
        built = build(t, done) if missing else {}
        for name in names:
            if name in missing:
                built[name].write.mode("overwrite").parquet(f"{path}/{name}")
            done[name] = spark.read.parquet(f"{path}/{name}")
            rows.append((name, done[name].count(), name not in missing, f"{path}/{name}"))
    return spark.createDataFrame(rows, "result string, rows long, reused boolean, path string")


def full_study_run(spark: SparkSession, root: str) -> DataFrame:
    """From raw extracts to every result of the study, each written; a repeated run over the same extracts builds nothing again."""
    return run_study(spark, root, f"{storage.shared_dir(spark)}/kohort-study/{extracts_version(spark, root)}")
