"""Stage extract files as they arrive, each file processed exactly once.

Hospital extracts are re-delivered in parts over weeks (late lab rows arrive
months after the draw).  A file-source stream with a checkpoint remembers
which files it has taken; each micro-batch keeps only rows not already
staged (identical rows count once) and writes them under a folder named by
its batch id, so a batch replayed after a failure overwrites its own output
instead of adding rows twice.  Staged rows are kept by the month of a timestamp,
where a table has one: equal rows lie in equal months, so a batch is compared only
with the months that it touches, not with everything staged before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kohort.sources.extracts import SCHEMAS
from kohort.sources.storage import path_exists


def stage_incrementally(spark: SparkSession, source_dir: str, table: str, target_dir: str, checkpoint_dir: str, month_of: str | None = None) -> int:
    """Process every new parquet file of ``table`` under ``source_dir``; returns the number of batches run.

    Runs with the available-now trigger: everything that has arrived is
    staged, then the query stops.  Run it again later to pick up new files.
    ``month_of`` names the timestamp whose months divide the staged rows; it must stay
    the same for one ``target_dir``.
    """
    schema = SCHEMAS[table]
    stored = StructType([*schema.fields, StructField("batch", LongType()), StructField("month", StringType())])
    batches = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().withColumn("month", F.coalesce(F.date_format(month_of, "yyyy-MM"), F.lit("none")) if month_of else F.lit("all"))
        if path_exists(spark, target_dir):
            # NULL-safe set difference against other batches; a replayed batch must not lose its own rows
            months = [r.month for r in rows.select("month").distinct().collect()]
            staged = spark.read.schema(stored).parquet(target_dir).filter((F.col("batch") != batch_id) & F.col("month").isin(months))
            rows = rows.subtract(staged.select(*rows.columns))
        rows.write.mode("overwrite").partitionBy("month").parquet(f"{target_dir}/batch={batch_id}")
        batches.append(batch_id)

    query = (
        spark.readStream.schema(schema)
        .parquet(source_dir)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(batches)


def staged_rows(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    """All rows staged so far for ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(target_dir).select(*SCHEMAS[table].names)
