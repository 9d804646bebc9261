"""Declared schemas and readers for the hospital extracts and lookups.

Types are declared, never inferred: dates arrive as ``yyyyMMdd`` integers and
are parsed later by :func:`kohort.functions.dates.ymd_date`, so that a
malformed value surfaces as NULL instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kohort.sources.storage import read_exported


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "patients": _schema(
        ("patient_id", StringType()),
        ("birth_date", IntegerType()),
        ("sex_code", IntegerType()),
        ("sex_label", StringType()),
        ("death_date", IntegerType()),
    ),
    "admissions": _schema(
        ("stay_id", LongType()),
        ("patient_id", StringType()),
        ("center_code", StringType()),
        ("center_name", StringType()),
        ("admission_date", IntegerType()),
        ("discharge_date", IntegerType()),
        ("icu_flag", IntegerType()),
        ("icu_days", DoubleType()),
    ),
    "chronic_conditions": _schema(
        ("patient_id", StringType()),
        ("condition_code", StringType()),
        ("condition_desc", StringType()),
        ("onset_date", IntegerType()),
        ("end_date", IntegerType()),
    ),
    "lab_results": _schema(
        ("patient_id", StringType()),
        ("draw_date", IntegerType()),
        ("analyte_desc", StringType()),
        ("value_text", StringType()),
        ("extracted_at", TimestampType()),
    ),
    "vaccinations": _schema(
        ("patient_id", StringType()),
        ("dose_date", IntegerType()),
        ("product", StringType()),
        ("extracted_at", TimestampType()),
    ),
    "waves": _schema(("period_name", StringType()), ("start_date", DateType()), ("end_date", DateType())),
    "hospitals": _schema(("center_name", StringType()), ("province", StringType()), ("center_type", StringType())),
    "hospital_aliases": _schema(("alias_name", StringType()), ("center_name", StringType())),
    "condition_groups": _schema(("condition_desc", StringType()), ("group_name", StringType())),
    "analytes": _schema(("analyte_desc", StringType()), ("lab_name", StringType())),
    "partner_labs": _schema(
        ("result_id", LongType()),
        ("patient_id", StringType()),
        ("draw_date", IntegerType()),
        ("analyte_desc", StringType()),
        ("value_text", StringType()),
        ("unit_text", StringType()),
    ),
    "lab_units": _schema(("lab_name", StringType()), ("standard_unit", StringType()), ("other_unit", StringType()), ("factor", DoubleType())),
}

EXTRACTS = ("patients", "admissions", "chronic_conditions", "lab_results", "vaccinations")
LOOKUPS = ("waves", "hospitals", "hospital_aliases", "condition_groups", "analytes")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the study's tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "|", rename: dict[str, str] | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Read a delimited text extract with a header row and a declared schema.

    Quoted text may hold separators, quotes and line breaks; an empty quoted
    field is an empty string, an empty bare one NULL.  The header names are
    replaced by the schema's names in order; ``rename`` then maps them to the
    names used downstream.
    """
    df = read_exported(spark, path, schema, sep, encoding)
    return df.withColumnsRenamed(rename) if rename else df
