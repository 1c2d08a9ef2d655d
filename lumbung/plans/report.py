"""Column reports: best-effort labelling of several columns, with per-column totals.

No sink is written. The report is four DataFrames: the merged value
dictionary per column, one status row per batch, one error row per failed
batch and one summary row per target column (even a column with no values).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions.text import text_key
from lumbung.labeling.model import StandInLabeller
from lumbung.labeling.runner import BEST_EFFORT, Labelling, label_keys
from lumbung.operators.columns import check_targets
from lumbung.operators.values import check_batch_size, distinct_cast_values, distinct_keys
from lumbung.sources.tables import read_table

# Default report targets for tender packages, in order.
PACKAGE_TARGETS = ["package_name", "supplier_name", "status", "note"]


@dataclass
class ColumnReport:
    columns: DataFrame
    dictionary: DataFrame
    batches: DataFrame
    errors: DataFrame


def _summary(labelling: Labelling, targets: Mapping[str, str | None], batch_size: int) -> DataFrame:
    spark = labelling.statuses.sparkSession
    target_rows = spark.createDataFrame(
        [(i, name, hint) for i, (name, hint) in enumerate(targets.items())],
        "_order int, column_name string, input_description string",
    )
    per_column = labelling.statuses.groupBy("column_name").agg(
        F.sum("size").cast("bigint").alias("total_values"),
        F.count(F.lit(1)).alias("total_batches"),
        F.sum((F.col("status") == "error").cast("int")).cast("bigint").alias("failed_batches"),
        F.min_by("column_description", F.when(F.col("status") == "ok", F.col("batch_index"))).alias(
            "column_description"
        ),
    )
    joined = target_rows.join(per_column, "column_name", "left")
    return joined.orderBy("_order").select(
        "column_name",
        "input_description",
        F.coalesce("total_values", F.lit(0)).cast("bigint").alias("total_values"),
        F.coalesce("total_batches", F.lit(0)).cast("bigint").alias("total_batches"),
        F.coalesce("failed_batches", F.lit(0)).cast("bigint").alias("failed_batches"),
        "column_description",
    )


def column_report(
    df: DataFrame,
    targets: Mapping[str, str | None],
    labeller=None,
    batch_size: int = 100,
    cast_values: bool = False,
    **label_options,
) -> ColumnReport:
    """Label the distinct values of several columns best-effort and report per column.

    ``targets`` maps column names to optional hints. With ``cast_values`` the
    values are any type cast to text and trimmed of spaces only (table mode);
    otherwise only text values count, stripped of the whitespace set.
    """
    check_batch_size(batch_size)
    names = list(targets)
    check_targets(df, names)
    # Table mode: texts trimmed of spaces only; other padding is part of the value the model labels.
    keys = distinct_cast_values(df, names) if cast_values else distinct_keys(df, names).select("column_name", "raw_value")
    labelling = label_keys(
        keys,
        labeller or StandInLabeller(),
        batch_size=batch_size,
        policy=BEST_EFFORT,
        hints=dict(targets),
        exact_values=cast_values,
        **label_options,
    )
    dictionary = labelling.dictionary
    if cast_values:
        labels = F.coalesce("labels", F.array().cast("array<string>")).alias("labels")
        found = dictionary.drop("batch_index")
        dictionary = labelling.batches.join(found, ["column_name", "raw_value"], "left").select(
            "column_name", "raw_value", labels, "batch_index"
        )
    return ColumnReport(
        columns=_summary(labelling, targets, batch_size),
        dictionary=dictionary,
        batches=labelling.statuses,
        errors=labelling.errors,
    )


def report_package_columns(spark, root: str) -> DataFrame:
    """Per-column report of tender package text columns (no hints, batch 100)."""
    packages = read_table(spark, root, "tender_packages")
    return column_report(packages, {t: None for t in PACKAGE_TARGETS}).columns


def report_package_columns_from_table(spark, root: str) -> DataFrame:
    """Table-mode dictionary of package name, status and fiscal year (cast to text, spaces trimmed)."""
    packages = read_table(spark, root, "tender_packages")
    targets: Sequence[str] = ["package_name", "status", "fiscal_year"]
    report = column_report(packages.select(*targets), {t: None for t in targets}, cast_values=True)
    return report.dictionary.select("column_name", "raw_value", "labels", "batch_index")
