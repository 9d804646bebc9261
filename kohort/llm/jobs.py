"""Corpus jobs over stored tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kohort.llm import alignment, decontamination, fingerprints, html_text, language, line_dedup, near_duplicates, packing, quality, suffix_dedup, toxicity, warc
from kohort.sources.storage import new_output_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def token_ranks() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names on every executor; its JSON file lies beside it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces() -> str:
    """The sentence-piece model in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(folds: int, fold: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document inside ten-word benchmark passages, and the items they come from."""
    hits = decontamination.benchmark_hits(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What exact removal of repeated hundred-byte strings leaves of each document."""
    cut = suffix_dedup.drop_repeated_strings(table(spark, root, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labelled ones is kept out of training."""
    docs, fold = table(spark, root, "documents"), held_out(4, 2)
    scores = toxicity.score_toxicity(docs, toxicity.labelled_texts(docs, table(spark, root, "labels").filter(~fold)))
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page without menus, adverts and other furniture."""
    return html_text.extract_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the long lines that an earlier document has, and the byte ranges removed."""
    return line_dedup.drop_repeated_lines(table(spark, root, "documents")).select("doc_id", "text", "spans", F.size("spans").cast("long").alias("n_removed"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether base rules and its group's outlier test keep it."""
    return quality.quality_verdicts(table(spark, root, "documents")).drop("document")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of each document and the number of its links to other texts."""
    return near_duplicates.similar_classes(table(spark, root, "documents")).drop("document")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document; a third of the documents is kept out of training."""
    docs, fold = table(spark, root, "documents"), held_out(3, 1)
    return language.identify_language(docs, docs.filter(~fold)).select("doc_id", fold.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and report each capture."""
    pages = table(spark, root, "pages")
    path = new_output_path(spark, "warc")
    warc.write_archives(warc.mark_revisits(pages), path)
    number = lambda c: F.col(c).cast(pages.schema["page_id"].dataType).alias(c)
    return warc.read_captures(spark, path).select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"), "complete")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), token_ranks())


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Groups in which two tokenizers cut each document, and how usual the corpus finds their links."""
    aligned = alignment.align_texts(table(spark, root, "documents"), token_ranks(), token_pieces())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of documents that fingerprints few bits apart join."""
    groups = fingerprints.fingerprint_groups(table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
