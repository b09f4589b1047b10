"""File sinks.

Writes go through Spark's committers: tasks write part files and the job
commit publishes them, so a lost executor only re-runs its tasks and a
rerun with ``overwrite`` replaces the folder with the same content.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint location, used for reliable checkpoints.

    It is the SparkContext's checkpoint folder, or ``spark.checkpoint.dir``
    of the session. If neither is set, a local session gets a new temporary
    folder; on a cluster that is an error, since machines do not share one.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tarmac-"))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint location."""
    return "/".join([checkpoint_dir(spark).rstrip("/"), *parts, uuid.uuid4().hex])


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` worked out once and kept in the shared checkpoint location."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    A table that is there but cannot be read is an error.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    there = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.parquet(path) if there else None


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with comma-separated part files, each with a header.

    NULL is written as an empty field and an empty string as ``""``. Spaces
    and tabs around values are written as they are (Spark's CSV writer would
    otherwise strip them, turning an all-space code into NULL on reading).
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`write_csv` with its column types.

    Records end at line feeds only, so a carriage return within a value, as
    feeds with Windows line ends have it in their last field, stays there.
    Empty strings, written as ``""``, stay apart from NULL.
    """
    reader = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").option("lineSep", "\n")
    # An empty field is read as this value first; a line feed is the one value that no field can have.
    reader = reader.option("nullValue", "\n")
    return reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it read back.

    Overwriting makes a rerun over the same input leave the table unchanged.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
