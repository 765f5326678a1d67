"""Tables that a job writes on its way, in the folder that all executors share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from custseg.sources.tables import shared_dir, write_and_read


class Scratch:
    """A new folder for one run. Later steps read the written tables, so a lost executor costs the
    step in hand only. Results may still read them after the run; remove the folder when done."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.folder = os.path.join(shared_dir(spark), "custseg-scratch", f"{job}-{uuid.uuid4().hex}")
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        self.tables += 1
        return write_and_read(df, os.path.join(self.folder, str(self.tables)), mode="errorifexists")
