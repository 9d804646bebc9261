"""Forecasts for left-out groups, daily occupancy, frequent sets and published classes on small cases made up for these tests."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kohort.operators.disclosure import coarsened_classes
from kohort.operators.itemsets import frequent_sets
from kohort.operators.occupancy import daily_occupancy
from kohort.plans.lab_jobs import in_standard_units
from kohort.plans.robustness_jobs import left_out_forecasts
from tests.numpy_models import baseline_hazard, fit


def test_forecasts_match_numpy(spark):
    """Group ``d`` holds all events of rows with ``b`` = 1, so without it the effect of ``b`` has no finite optimum."""
    make = np.random.default_rng(3)
    d = pd.DataFrame({"g": make.choice(list("acd"), 400), "t": make.integers(1, 15, 400), "a": make.integers(0, 6, 400), "b": make.integers(0, 2, 400)})
    d["e"] = (make.random(400) < 0.2 + 0.08 * d["a"]).astype(int) * ((d["b"] == 0) | (d["g"] == "d"))
    got = {r["g"]: r for r in left_out_forecasts(spark.createDataFrame(d), "g", "t", "e", ["a", "b"]).collect()}
    assert got["d"]["expected"] is None and got["d"]["c"] is None
    for g in "ac":
        own, rest = d[d["g"] == g], d[d["g"] != g]
        x, t, e = rest[["a", "b"]].to_numpy(float), rest["t"].to_numpy(), rest["e"].to_numpy()
        beta = fit(x, t, e)
        steps = baseline_hazard(beta, x, t, e, np.zeros(len(t), int))
        risk, time, event = np.exp(own[["a", "b"]].to_numpy(float) @ beta), own["t"].to_numpy(), own["e"].to_numpy()
        expected = sum(w * max([h for (_, day), h in steps.items() if day <= u], default=0.0) for w, u in zip(risk, time))
        later = (event[:, None] == 1) & ((time[:, None] < time) | ((time[:, None] == time) & (event == 0)))
        equal = np.isclose(risk[:, None], risk, rtol=1e-12)
        c = (later & ~equal & (risk[:, None] > risk)).sum() + (later & equal).sum() / 2
        assert (got[g]["rows"], got[g]["events"]) == (len(own), event.sum())
        assert got[g]["expected"] == pytest.approx(expected, rel=1e-6) and got[g]["c"] == pytest.approx(c / later.sum(), rel=1e-9)


def test_occupancy_counts_a_person_once_a_day(spark):
    """Overlapping, nested, repeated, same-day and undated stays, against a day-by-day count."""
    make = np.random.default_rng(5)
    stays = [(str(make.integers(3)), str(make.integers(6)), int(a), int(a + make.integers(-1, 9)), int(make.integers(2))) for a in make.integers(0, 40, 80)]
    df = spark.createDataFrame([*stays, *stays[:9], ("0", "1", None, 5, 1), ("0", "1", 5, None, 1)], "p string, who string, a int, b int, icu int")
    df = df.withColumns({c: F.date_from_unix_date(c) for c in "ab"})
    got = daily_occupancy(df, "p", "who", "a", "b", {"n": F.lit(True), "icu_n": F.col("icu") == 1}).withColumn("day", F.unix_date("day")).collect()
    everyone, intensive = ({(p, day, who) for p, who, a, b, icu in stays for day in range(a, b) if icu >= least} for least in (0, 1))
    n, icu = (Counter(key[:2] for key in keys) for keys in (everyone, intensive))
    assert sorted(map(tuple, got)) == sorted((*key, count, icu[key]) for key, count in n.items())


def test_frequent_sets_match_all_subsets(spark):
    make = np.random.default_rng(6)
    people = {i: [x for x in "abcdef" if make.random() < 0.45] for i in range(200)}
    pairs = spark.createDataFrame([(i, x, i % 2) for i, items in people.items() for x in items], "who int, item string, odd int")
    counts = Counter(s for items in people.values() for k in range(2, 7) for s in combinations(items, k))
    got = {tuple(r["items"]): r["people"] for r in frequent_sets(pairs, "who", "item", 200, 0.05, "odd").collect()}
    assert got == {s: n for s, n in counts.items() if n >= 10} and max(map(len, got)) > 2
    assert frequent_sets(pairs.limit(0), "who", "item", 0, 0.05, "odd").count() == 0


def test_small_classes_lose_detail_first(spark):
    """Two pairs are large enough as they are; two single rows share a tens digit; the last has no one beside it."""
    df = spark.createDataFrame([(11,), (11,), (None,), (None,), (21,), (22,), (35,)], "v int")
    got = coarsened_classes(df, [{"v": F.col("v")}, {"v": (F.floor(F.col("v") / 10) * 10).cast("int")}], 2).collect()
    assert {(r["level"], r["v"], r["people"]) for r in got} == {(1, 11, 2), (1, None, 2), (2, 20, 2), (3, None, 1)}
    assert coarsened_classes(df.limit(0), [{"v": F.col("v")}], 2).count() == 0


def test_spelling_of_a_unit_changes_nothing(spark):
    """The micro sign, the small and the capital Greek letter are one; a missing unit is not guessed."""
    units = ["µmol/L", " μMOL/l\t", "ΜMOL/L", "mg/dl", None]
    rows = spark.createDataFrame([(i, " Creatinine ", "88,4", u) for i, u in enumerate(units)], "id int, analyte_desc string, value_text string, unit_text string")
    analytes = spark.createDataFrame([("Creatinine", "lab_creatinine")], "analyte_desc string, lab_name string")
    known = spark.createDataFrame([("lab_creatinine", "mg/dL", "μmol/L", 0.5)], "lab_name string, standard_unit string, other_unit string, factor double")
    got = {r["id"]: (r["value"], r["status"]) for r in in_standard_units(rows, analytes, known).collect()}
    assert got == {0: (44.2, "ok"), 1: (44.2, "ok"), 2: (44.2, "ok"), 3: (88.4, "ok"), 4: (None, "unknown unit")}
