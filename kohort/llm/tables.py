"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.sources.storage import shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared working folder and read it back.

    Cuts the lineage, so a lost executor costs at most the running stage, and
    fixes values such as generated row numbers.  The folder is new for every
    call and goes when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/kohort-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """The columns an operator needs, and ``document``, a key of id and text.

    The key is the same whenever the row is computed again, also for null and
    repeated ids; rows equal in both are one document.
    """
    return docs.select(
        F.struct(F.col(id_col).alias("id"), F.hash(F.col(text_col)).alias("hash")).alias("document"),
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        *more,
    )


def spread_join(rows: DataFrame, few: DataFrame, keys: list[str], how: str = "inner", ways: int = 16) -> DataFrame:
    """Join ``rows`` to ``few``, which has every key at most once, with each key dealt over ``ways`` partitions."""
    dealt = rows.withColumn("_way", F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns if c not in keys]), F.lit(ways)))
    copies = few.withColumn("_way", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ways - 1).cast("long"))))
    return dealt.join(copies, [*keys, "_way"], how).drop("_way")
