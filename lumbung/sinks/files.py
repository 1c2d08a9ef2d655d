"""File sinks: JSON Lines, CSV, dead letters and dry-run exports.

Outputs are folders of part files written by the executors in parallel; the
driver only receives counts, gathered with ``DataFrame.observe`` during the
write itself so the data is not scanned a second time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lumbung.functions.json_values import iso_timestamp, row_json
from lumbung.functions.text import label_text
from lumbung.session import materialize
from lumbung.sources.tables import quoted, require_columns

RECORD_COLUMNS = ["source_event_id", "raw_value", "labels", "confidence_score", "model_name", "categorized_at"]


class NotRecordsError(TypeError):
    """The CSV sink takes labelled records only."""


def json_lines(df: DataFrame) -> DataFrame:
    """Each row as one JSON object line (column ``value``), delivery-safe values, nulls kept."""
    return df.select(row_json(df).alias("value"))


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as UTF-8 JSON Lines under ``path``; returns the number of rows written.

    ``overwrite`` replaces earlier output, ``append`` adds part files.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    seen = Observation("jsonl")
    json_lines(df).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).text(path)
    return int(seen.get["rows"])


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a JSON Lines folder, as text (column ``line``)."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def records_for_csv(records: DataFrame) -> DataFrame:
    """Labelled records as the six CSV text fields; anything else is refused."""
    if set(records.columns) != set(RECORD_COLUMNS):
        raise NotRecordsError(f"the CSV sink takes labelled records with columns {RECORD_COLUMNS}")
    return records.select(
        "source_event_id",
        "raw_value",
        label_text("labels").alias("labels"),
        F.col("confidence_score").cast("string").alias("confidence_score"),
        "model_name",
        iso_timestamp(F.col("categorized_at")).alias("categorized_at"),
    )


def csv_line(columns: Sequence[str]) -> Column:
    """One CSV line of text columns; a field with a comma, quote, CR or LF is quoted and keeps its line ends."""
    def field(name: str) -> Column:
        value = F.coalesce(F.col(name), F.lit(""))
        return F.when(value.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)

    return F.concat_ws(",", *map(field, columns))


def _holds_lines(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.text(path).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def write_csv_records(records: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write labelled records as CSV: six fixed columns, CRLF lines, RFC 4180 quoting.

    The header is a row of its own in front of the records, so it lies in the
    first part file and the parts joined in name order are one CSV file. With
    ``append`` it is written only when ``path`` is new or empty. Returns the
    number of records written.
    """
    spark = records.sparkSession
    seen = Observation("csv")
    lines = records_for_csv(records).select(csv_line(RECORD_COLUMNS).alias("value")).observe(seen, F.count(F.lit(1)).alias("rows"))
    if mode != "append" or not _holds_lines(spark, path):
        lines = spark.createDataFrame([(",".join(RECORD_COLUMNS),)], "value string").coalesce(1).unionAll(lines)
    lines.write.mode(mode).option("lineSep", "\r\n").text(path)
    return int(seen.get["rows"])


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV record folder back as text columns."""
    schema = ", ".join(f"{c} string" for c in RECORD_COLUMNS)
    rows = spark.read.options(header=False, quote='"', escape='"', multiLine=True, lineSep="\n").schema(schema).csv(path)
    # Lines are cut at LF, so that line ends inside a field stay as they are; the CR is left at the last field.
    rows = rows.withColumn("categorized_at", F.rtrim("categorized_at", F.lit("\r")))
    # The confidence of a record is a number, so only the header row holds its name there.
    return rows.where(~F.col("confidence_score").eqNullSafe("confidence_score"))


def write_dead_letters(dead: DataFrame, path: str) -> int:
    """Overwrite ``path`` with the dead-letter records, only when there is at least one.

    The records are materialized first so the emptiness check and the write
    see the same rows; with none, earlier output is left as it is.
    """
    kept = materialize(dead)
    if kept.isEmpty():
        return 0
    return write_jsonl(kept, path, "overwrite")


def write_dry_run(
    rows: DataFrame,
    path: str,
    summary: dict,
    preview_rows: int = 10,
) -> dict:
    """Save all output rows and a summary to ``path`` instead of delivering them.

    Rows go to ``path/rows`` as JSON Lines; the summary, with the number of
    rows saved, goes to ``path/summary.json``. The summary and a preview of
    ``preview_rows`` rows are printed.
    """
    saved = write_jsonl(rows, f"{path}/rows", "overwrite")
    full = {**summary, "saved_rows": saved}
    spark = rows.sparkSession
    spark.createDataFrame([(json.dumps(full, ensure_ascii=False, default=str),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/summary.json")
    print(f"dry run summary: {json.dumps(full, ensure_ascii=False, default=str)}")
    for line in read_jsonl_lines(spark, f"{path}/rows").limit(preview_rows).collect():
        print(f"dry run row: {line['line']}")
    return full


def select_existing(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """The chosen columns in the given order (all when None); fails naming any missing one."""
    if columns is None:
        return df
    require_columns(df, columns)
    return df.select(*[quoted(c) for c in columns])
