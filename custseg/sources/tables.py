"""Reading the input tables and locating the job's own output tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Our own setting: where the jobs write their tables. Falls back to the
# cluster's shared checkpoint folder.
TABLES_DIR_CONF = "custseg.tables.dir"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    ``custseg.tables.dir`` wins, then ``spark.checkpoint.dir``. Only a local
    session without either gets a fresh temporary folder; on a cluster that
    would be machine-local, so it is an error instead.
    """
    value = spark.conf.get(TABLES_DIR_CONF, None) or _checkpoint_dir(spark)
    if value:
        return value
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {TABLES_DIR_CONF} or spark.checkpoint.dir to a shared folder before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="custseg-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def job_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """Stable folder for the tables one job writes over one input folder.

    Reruns over the same input overwrite (or extend) the same tables; runs
    over different inputs never share state, since the folder name carries a
    digest of the input location.
    """
    folder = os.path.join(shared_dir(spark), "custseg-tables", job)
    if data_dir is None:
        return folder
    tag = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
    return os.path.join(folder, tag)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage.

    Reading back cuts the lineage: later steps and retries start from the
    written files, not from a recomputation of the whole input.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For small derived tables (one row per customer) that several branches
    of a plan reuse: without it each branch would recompute them from the
    lines, and a lost executor would replay the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
