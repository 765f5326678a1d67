"""Every job with reference SQL returns exactly what the SQL returns."""

import os

import pytest

from custseg.plans import  stored_model_jobs
from tests.oracle import assert_same, duck


def test_history_matches_reference_sql(spark, small_dir):
    assert_same(
        stored_model_jobs.segment_assignment_history(spark, small_dir),
        duck(small_dir),
        stored_model_jobs.SEGMENT_ASSIGNMENT_HISTORY_SQL,
    )
