"""Reading export folders by format, with fallback locations.

``read_exports`` picks the files from a format name: ``csv`` or ``excel`` (any
case). Both go through the decoder of the drop folder, so the same records are
valid everywhere. Unknown names are rejected. ``read_first_existing`` tries locations in order and moves on
only when a location does not exist.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.schema import SOURCE_COLUMNS
from custseg.sources import landing

FORMATS = ("csv", "excel")


def decoded_exports(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    """All records of the files under ``path`` (recursively), one task per file.

    A file with an unknown extension or none counts as CSV. Files of another format are rejected.
    """
    kind = fmt.lower()
    if kind not in FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; expected one of {', '.join(FORMATS)}")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )
    found = F.coalesce(landing.file_format(F.col("path")), F.lit("csv"))
    return landing.decode_files(files, F.when(found == kind, found))


def read_exports(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    """Valid records of an export folder."""
    return landing.loaded_records(decoded_exports(spark, fmt, path)).select(*SOURCE_COLUMNS)


def left_out(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    """What ``read_exports`` leaves out: rejected or unreadable files and quarantined records."""
    return landing.quarantined_records(decoded_exports(spark, fmt, path))


def _missing(exc: AnalysisException) -> bool:
    return (exc.getCondition() or "").startswith("PATH_NOT_FOUND")


def read_first_existing(spark: SparkSession, fmt: str, paths: list[str]) -> DataFrame:
    """Read the first of ``paths`` that exists; an error naming all if none does."""
    for path in paths:
        try:
            df = read_exports(spark, fmt, path)
            df.schema  # resolves the relation, which lists the location
            return df
        except AnalysisException as exc:
            if not _missing(exc):
                raise
    raise FileNotFoundError(f"none of the export locations exists: {', '.join(paths)}")
