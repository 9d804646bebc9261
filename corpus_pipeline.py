"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kohort.llm import decontamination, jobs, line_dedup, near_duplicates, packing, quality
from kohort.llm.tables import written


def with_key(docs: DataFrame) -> DataFrame:
    """Each row as a whole under ``all``, and ``document``, the operators' key of id and text."""
    key = F.struct(F.col("doc_id").alias("id"), F.hash("text").alias("hash"))
    return docs.select(F.struct(*docs.columns).alias("all"), key.alias("document"))


def chosen(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document is in ``verdicts``."""
    return with_key(docs).join(verdicts.select("document"), "document", "left_semi").select("all.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far from their language and source."""
    return chosen(docs, quality.quality_verdicts(docs).filter("kept"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ranked document of each class of near-duplicates, and one row of it."""
    firsts = near_duplicates.similar_classes(docs).filter("first").select("document").distinct()
    return with_key(docs).join(firsts, "document").dropDuplicates(["document"]).select("all.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has, and drop documents of which nothing is left."""
    spans = max(docs.columns, key=len) + "_"
    cut = line_dedup.drop_repeated_lines(docs, spans_col=spans)
    cut = cut.filter((F.size(spans) == 0) | (F.trim("text") != "")).drop(spans)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ten-word passage of a benchmark item."""
    hits = decontamination.benchmark_hits(docs, jobs.table(spark, sf_dir, "benchmark"))
    return chosen(docs, hits.filter("n_hit = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packing.pack_documents(docs, jobs.token_ranks())


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("substring dedup", cut_repeated_lines),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
