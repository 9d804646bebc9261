"""The baseline table's text cells against plain Python over the same cohort."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from kohort.plans import baseline_table as bt
from kohort.sources.extracts import Tables


def half_up(x: float, digits: str) -> str:
    return str(Decimal(repr(float(x))).quantize(Decimal(digits), ROUND_HALF_UP))


def test_published_sex_row(spark):
    """Known counts of a published table with 37,274 patients give its printed cells and p-value."""
    counts = {(1, 1): 4211, (1, 0): 17209, (0, 1): 2991, (0, 0): 12863}
    rows = spark.createDataFrame([(s, d, n) for (s, d), n in counts.items()], "sex int, hospital_outcome int, n int").selectExpr("sex", "hospital_outcome", "explode(sequence(1, n)) as i")
    other = {**bt.NUMBERS, **bt.FLAGS}
    frame = rows.selectExpr("*", "'County Hospital' as center_type", *[f"cast(0 as int) as {c}" for c in other.values() if c != "sex"])
    got = {r["position"]: tuple(r)[1:] for r in bt.baseline_rows(frame).filter("position <= 3").collect()}
    assert got[1] == ("n", None, "37274", "7202", "30072", None)
    assert got[2] == ("Sex", "Female", "21420 (57.5)", "4211 (58.5)", "17209 (57.2)", "0.057")
    assert got[3] == ("Sex", "Male", "15854 (42.5)", "2991 (41.5)", "12863 (42.8)", None)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_cells_match_the_cohort(spark, tables, request):
    root = request.getfixturevalue(tables)
    people = bt.baseline_cohort(Tables(spark, root)).toPandas()
    table = sorted(bt.table_one_layout(spark, root).collect())
    assert [r["position"] for r in table] == list(range(1, len(table) + 1))
    assert [v for v in dict.fromkeys(r["variable"] for r in table)] == ["n", *bt.ORDER]
    died = people["hospital_outcome"] == 1
    for name, rows in {"overall": people, "deceased": people[died], "survivor": people[~died]}.items():
        for r in table[1:]:
            if r["variable"] in bt.NUMBERS:
                q = np.percentile(rows[bt.NUMBERS[r["variable"]]].dropna().astype(float), [50, 25, 75])
                want = "{} [{},{}]".format(*[half_up(x, "1") for x in q])
            else:
                column = bt.FLAGS.get(r["variable"], "center_type")
                value = r["level"] if column == "center_type" else {"Female": 1, "Male": 0, "Yes": 1, "No": 0}[r["level"]]
                n = int((rows[column] == value).sum())
                want = f"{n} ({half_up(100.0 * n / len(rows), '0.1')})"
            assert r[name] == want, (r["variable"], r["level"], name)
    firsts = [r for r, before in zip(table, [None, *table]) if before is None or r["variable"] != before["variable"]]
    assert all(r["p_value"] is not None for r in firsts[1:]) and sum(r["p_value"] is not None for r in table) == len(firsts) - 1
    assert all(r["p_value"] == "<0.001" or not math.isnan(float(r["p_value"])) for r in firsts[1:])
