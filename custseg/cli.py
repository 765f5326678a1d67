"""Run one job from the command line.

    spark-submit custseg/cli.py train_segments /data/retail --output /data/out/labels
    python -m custseg.cli recommend_product_stored_model /data/retail --show 5
    python -m custseg.cli train_with_options /data/retail --k 6 --date-patterns "M/d/y H:mm" --no-force

The session comes from ``spark-submit`` (or a local one when run with
``python``). The job's result is shown, or written as Parquet (or CSV) to
``--output``.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from custseg.plans import (
    approx_jobs,
    campaign_jobs,
    incremental_jobs,
    ingest_jobs,
    line_jobs,
    model_review_jobs,
    rfm_jobs,
    segment_sql,
    stored_model_jobs,
    training_jobs,
)
from custseg.schema import FEATURES, SOURCE_COLUMNS

# The runnable jobs of each module.
JOBS = {
    line_jobs: [
        "drop_incomplete_lines", "line_totals", "parse_invoice_dates", "latest_invoice", "days_before",
        "quarantine_invalid_lines", "dedupe_invoice_lines", "invoice_quality_report", "snapshot_raw_lines",
        "snapshot_raw_lines_csv", "match_returns",
    ],
    rfm_jobs: [
        "invoice_line_counts", "customer_recency", "customer_frequency", "customer_monetary", "customer_rfm",
        "customer_rfm_joined", "customer_rfm_as_of", "monthly_rfm_snapshots", "rfm_features", "scaler_stats",
        "rfm_zscores", "invoice_summary", "canonical_descriptions", "rfm_from_deliveries",
    ],
    stored_model_jobs: [
        "load_latest_model", "assign_stored_segments", "stored_model_cost", "segment_cost_breakdown",
        "model_version_drift", "new_customer_scoring", "customer_centre_distances", "label_raw_lines",
        "segment_profile", "segment_value", "best_segment", "segment_product_counts", "top_products_per_segment",
        "recommend_per_segment", "recommend_product_stored_model", "segment_migration",
        "segment_assignment_history", "monthly_segment_sizes", "segment_at_purchase",
    ],
    training_jobs: [
        "train_segments", "kmeans_centres", "train_segments_elbow", "train_or_reuse_model", "segment_report",
        "recommend_product", "train_segments_kmeanspp", "elbow_search_kmeanspp", "train_with_options",
    ],
    ingest_jobs: ["ingest_csv_files", "ingest_workbooks", "ingest_by_format", "read_with_fallback", "landing_file_inventory"],
    approx_jobs: ["approx_customer_frequency", "approx_rfm_quantiles", "approx_top_products", "sampled_segment_profile"],
    campaign_jobs: ["cohort_retention", "product_pair_rules", "recommend_unbought_product"],
    incremental_jobs: ["upsert_customer_rfm"],
    model_review_jobs: ["backtest_saved_model", "promote_better_model", "assign_promoted_segments"],
    segment_sql: ["recommend_product_sql"],
}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {name: getattr(module, name) for module, names in JOBS.items() for name in names}


def training_settings(job: Callable[..., DataFrame], given: dict[str, object]) -> dict[str, object]:
    """The arguments of a training job: its own defaults with what was given on the command line."""
    given = {name: value for name, value in given.items() if value is not None}
    accepted = inspect.signature(job).parameters
    settings = {"force": given.pop("force")} if "force" in given else {}
    if given:
        settings["options"] = dataclasses.replace(accepted["options"].default, **given) if "options" in accepted else given
    refused = settings.keys() - accepted.keys()
    if refused:
        raise ValueError(f"{job.__name__} does not take these settings: {', '.join(sorted(refused))}")
    return settings


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(description="Run one customer-segmentation job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    training = parser.add_argument_group("training", "for jobs that take them; the job's own settings otherwise")
    training.add_argument("--force", action=argparse.BooleanOptionalAction, help="train even if there is a stored model")
    training.add_argument("--k", type=int, help="number of segments")
    training.add_argument("--rounds", type=int, help="k-means rounds")
    training.add_argument("--features", nargs="+", choices=FEATURES)
    training.add_argument("--on-invalid", choices=["zero", "skip", "error"], help="customers who lack a feature")
    training.add_argument("--clean-by", nargs="+", choices=SOURCE_COLUMNS, help="columns in which a line needs a value")
    training.add_argument("--date-patterns", nargs="+", help="such as 'd/M/y H:mm'; the first that fits counts")
    args = parser.parse_args(argv)
    names = ["force", *(field.name for field in dataclasses.fields(training_jobs.TrainingOptions))]
    try:
        settings = training_settings(available[args.job], {name: getattr(args, name) for name in names})
    except ValueError as error:
        parser.error(str(error))

    spark = SparkSession.builder.appName(f"custseg-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **settings)
    if args.output:
        if args.format == "csv":
            from custseg.sources.delimited import write_csv

            write_csv(result, args.output)
        else:
            result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
