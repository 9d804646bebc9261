"""Staging, export and the shared working folder.

Intermediate and exported tables go under the folder the cluster names in
``spark.checkpoint.dir`` (shared by all executors).  Only a local-mode session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
import pandas as pd
from pyspark.sql.types import StringType, StructType

SUCCESS_MARKER = "_SUCCESS"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder (``spark.checkpoint.dir``).

    When it is unset on a local-mode session a fresh private folder is created
    and registered; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="kohort-work-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a committed table (with its success marker) exists at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def stage_table(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, bool]:
    """Write ``df`` as parquet at ``path`` unless a complete copy is already there.

    The output committer writes the success marker only when every task has
    committed, so a run stopped midway leaves a folder without it; the next run
    then rewrites the folder from scratch.  Returns the staged table and
    whether it was reused.
    """
    if is_complete(spark, path):
        return spark.read.parquet(path), True
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), False


def staging_path(spark: SparkSession, source_root: str, table: str) -> str:
    """Deterministic staged location of one source table, so later runs find it."""
    tag = hashlib.sha1(source_root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/kohort-staged/{tag}/{table}"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared working folder for one export."""
    return f"{shared_dir(spark)}/kohort-exports/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that several readers share one run and lost executors cost nothing."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


EMPTY_TEXT = "\u0000"
FILE_CHARS = 1 << 25
NUMERIC_TYPES = {"int", "bigint", "smallint", "tinyint", "double", "float"}


def _text_field(name: str, numeric: bool):
    c = F.col(name)
    if numeric:
        return F.coalesce(c.cast("string"), F.lit(""))
    return F.coalesce(F.concat(F.lit('"'), F.regexp_replace(c.cast("string"), '"', '""'), F.lit('"')), F.lit(""))


def export_table(df: DataFrame, path: str, sep: str = ",", quote_text: bool = True) -> None:
    """Write delimited text with a header, quoting every non-numeric field.

    Lines are built by JVM expressions: text (and dates) in double quotes with
    inner quotes doubled, numbers bare, NULL as an empty unquoted field.  Each
    task then cuts its lines into files of about ``FILE_CHARS`` and puts the header
    in front of each, so every output file reads on its own.  A file with line breaks
    inside text is read by one task, whose work is bounded by that size.
    :func:`read_exported` gives back the same values, delimiters, quotes and line
    breaks inside text included.
    """
    numeric = [(not quote_text) or (t in NUMERIC_TYPES or t.startswith("decimal")) for _, t in df.dtypes]
    line = F.concat_ws(sep, *[_text_field(c, n) for c, n in zip(df.columns, numeric)]).alias("value")
    header, most = sep.join(df.columns), FILE_CHARS

    def files(batches):
        lines, size, first = [header], 0, True
        for value in (value for batch in batches for value in batch["value"]):
            lines.append(value)
            size += len(value)
            if size >= most:
                yield pd.DataFrame({"value": ["\n".join(lines)]})
                lines, size, first = [header], 0, False
        if first or size:
            yield pd.DataFrame({"value": ["\n".join(lines)]})

    # each record is the whole text of one file
    writer = df.select(line).mapInPandas(files, "value string").write.mode("errorifexists")
    writer.option("lineSep", "\n").option("maxRecordsPerFile", 1).text(path)


def read_exported(spark: SparkSession, path: str, schema: StructType, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Read a table written by :func:`export_table` back with its declared schema.

    An empty quoted field is an empty string and an empty unquoted one is NULL.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .option("emptyValue", EMPTY_TEXT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    text = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, F.lit("")).otherwise(F.col(c)) for c in text}) if text else df
