"""Table, query and record sources.

A source is anything Spark reads: a Parquet folder, a catalog table, a view, or
a database table through the partitioned JDBC reader. Every function returns a
lazy DataFrame so Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.functions.text import strip_ws
from lumbung.operators.ranking import global_rank


class MissingColumnsError(ValueError):
    """A requested column is not in the source; the message lists the sorted missing names."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(set(missing))
        super().__init__(f"missing columns: {', '.join(self.missing)}")


class NotAQueryError(ValueError):
    """The SQL text is blank or is not a single statement returning rows."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` (``root/name.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, root: str, names: Sequence[str]) -> None:
    """Register Parquet tables under ``root`` as temporary views named after them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail with the sorted missing names unless every name is a column (case-sensitive)."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(missing)


def quoted(name: str) -> Column:
    """Column reference that is safe for any name, including dots and spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def source_query(spark: SparkSession, query: str) -> DataFrame:
    """Run one read-only SQL query and return its rows, columns as the query names them.

    Blank text fails. The text is planned as a derived table, so anything that
    is not a single query returning rows (DDL, DML, several statements) fails
    to parse before any table is touched.
    """
    text = (query or "").strip()
    while text.endswith(";"):
        text = text[:-1].rstrip()
    if not text:
        raise NotAQueryError("the SQL query is blank")
    try:
        return spark.sql(f"SELECT * FROM (\n{text}\n) AS source_query")
    except Exception as exc:
        raise NotAQueryError(f"not a single read-only query: {exc}") from exc


def source_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table through Spark's JDBC reader, partitioned on a numeric column.

    A single ``query`` option reads in one task; large tables need bounds so
    the read is split across executors.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def source_table(
    df: DataFrame, columns: Sequence[str], order_by: str | None = None, rank_col: str = "scan_rank"
) -> DataFrame:
    """Scan named columns, optionally ranked in ascending order of one column (nulls last).

    Every name must exist (case-sensitive). With ``order_by`` the result gains
    ``rank_col``, the 1-based position in that order; ties follow by content.
    """
    require_columns(df, [*columns, *([order_by] if order_by else [])])
    projected = df.select(*[quoted(c) for c in dict.fromkeys([*columns, *([order_by] if order_by else [])])])
    if order_by is None:
        return projected.select(*[quoted(c) for c in columns])
    ranked = global_rank(projected, [quoted(order_by)], rank_col=rank_col)
    return ranked.select(*[quoted(c) for c in columns], rank_col)


def source_records(
    df: DataFrame,
    id_column: str,
    value_column: str,
    rank_col: str | None = None,
    keep_order_key: bool = False,
) -> DataFrame:
    """Extract (source_event_id, raw_value) records as stripped text.

    Both columns are cast to text and stripped of the whitespace set; rows
    where either is then null or empty are dropped. Repeated ids and rows stay.
    With ``rank_col`` each record gets its 1-based position in ascending order
    of the uncast id, then of the value; ``keep_order_key`` keeps that uncast id as ``_order_id``.
    """
    require_columns(df, [id_column, value_column])
    records = (
        df.select(
            quoted(id_column).alias("_order_id"),
            strip_ws(quoted(id_column).cast("string")).alias("source_event_id"),
            strip_ws(quoted(value_column).cast("string")).alias("raw_value"),
        )
        .where((F.col("source_event_id") != "") & (F.col("raw_value") != ""))
    )
    if rank_col is None:
        return records if keep_order_key else records.drop("_order_id")
    # Equal ids are ordered by value, so the rank of every record is repeatable.
    ranked = global_rank(records, ["_order_id", "raw_value"], rank_col=rank_col)
    return ranked.select("source_event_id", "raw_value", rank_col)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[Column | str], rank_col: str = "row_rank") -> DataFrame:
    """Keep the first ``n`` rows in the stated order, numbered 1..n in ``rank_col``.

    Planned as a top-N (``TakeOrderedAndProject``): each task keeps its best n
    rows, so only n rows per task cross the network. Reusing the capped rows
    for both labelling and output needs them materialized, since a top-N over
    ties is not repeatable.
    """
    if n < 1:
        raise ValueError("the row limit must be at least 1")
    orders = [F.col(c) if isinstance(c, str) else c for c in order_by]
    top = df.orderBy(*orders).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*orders)))
