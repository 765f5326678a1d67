"""CSV tables that round-trip exactly through Spark's CSV reader and writer.

Defaults of the CSV source lose information: an empty string comes back as
null, blanks around fields are trimmed on write, quotes inside fields need
an escape, and timestamps keep only milliseconds. These options keep
every value: null is written as an empty field and an empty string as
``""``; on reading, quoted-empty fields arrive as a private marker that is
turned back into an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
WRITE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A file whose fields may hold line breaks is read by one task, so large tables go to many files.
RECORDS_PER_FILE = 1_000_000
# Stands for a quoted empty field while reading; never written.
EMPTY_MARK = "\u0000empty\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header, replacing ``path`` by default."""
    df.write.mode(mode).options(**COMMON, **WRITE, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read CSV with a declared schema: nothing is inferred, text is kept as is."""
    raw = spark.read.schema(schema).options(**COMMON, nullValue="", emptyValue=EMPTY_MARK).csv(path)
    return raw.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
