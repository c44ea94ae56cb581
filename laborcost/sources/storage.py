"""Where jobs write, and how tables and CSV files are written and read back.

Jobs write under the shared folder named by ``spark.checkpoint.dir``, the one
every executor can reach. Each job run takes a fresh sub-folder, so a run only
ever replaces what it wrote itself. On a local master without the setting, a
new scratch folder serves the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder of the session's ``spark.checkpoint.dir``."""
    folder = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="laborcost-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors when building the session")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/laborcost/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Replaces the Parquet table at ``path`` with ``df``, sorted when asked."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back: its plan
    is cut, lost executors cost nothing already done, and its size is known to later joins."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replaces the CSV output at ``path``: a header row, fields with commas or
    quotes quoted, nulls as empty unquoted fields. ``single_file`` gathers the
    rows into one file and is meant for small final tables only."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .option("header", True).option("quoteAll", False).option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a headed CSV with a declared schema, matching columns by header
    name and failing on a malformed row. An unquoted empty field is null, a
    quoted one is empty text: nulls are marked by a character no field holds."""
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
            .option("escape", '"').option("nullValue", "\u0001").option("emptyValue", "")
            .csv(path))
