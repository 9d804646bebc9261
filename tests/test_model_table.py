"""Text tables as typed rows; the values are made up for the test."""

from __future__ import annotations

from kohort.plans.model_table import typed_model_table


def test_types_placeholders_and_waves(spark):
    rows = [("1", "1", "2.5", "0", "1", "0", "x"), ("2", "0", ".", "0", "0", "0", None), ("3", "0", "", "0", "0", "1", ""), ("3", None, " 4 ", "1", "1", "0", "."), ("4", "no", "7", None, "0", None, "y")]
    text = spark.createDataFrame(rows, "stay_id string, uci string, u_stay string, wave_2 string, wave_1 string, wave_10 string, center string")
    df = typed_model_table(text)
    assert df.dtypes == [("stay_id", "bigint"), ("uci", "int"), ("u_stay", "double"), ("center", "string"), ("wave", "string")]
    assert [tuple(r) for r in df.collect()] == [
        (1, 1, 2.5, "x", "Wave 1"), (2, 0, None, None, None), (3, 0, None, "", "Wave 10"), (3, None, 4.0, ".", "Wave 1"), (4, None, 7.0, "y", None),
    ]
    assert typed_model_table(text.limit(0)).count() == 0
