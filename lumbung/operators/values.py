"""Lookup keys, distinct values and model batches.

Many target columns travel as one long table ``(column_name, raw_value)``, so a
single scan and a single shuffle serve all of them. Distinct values use Spark's
partial (map-side) aggregation: a value that fills a tenth of the rows costs
one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lumbung.functions.text import text_key
from lumbung.operators.ranking import global_rank
from lumbung.sources.tables import quoted, require_columns

MAX_BATCH_SIZE = 1000


def check_batch_size(size: int, upper: int | None = MAX_BATCH_SIZE) -> int:
    if size < 1 or (upper is not None and size > upper):
        raise ValueError(f"batch size must be between 1 and {upper}" if upper else "batch size must be at least 1")
    return size


def filter_text_values(df: DataFrame, targets: Sequence[str], id_column: str) -> DataFrame:
    """One row per input row and target with a non-null key: id, column_name, raw_value, value_key.

    ``raw_value`` is the original (untrimmed) text; ``value_key`` is the key.
    Keys are not deduplicated here.
    """
    require_columns(df, [*targets, id_column])
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = [
        F.struct(
            F.lit(t).alias("column_name"),
            (quoted(t) if isinstance(fields[t], StringType) else F.lit(None).cast("string")).alias("raw_value"),
            text_key(quoted(t), fields[t]).alias("value_key"),
        )
        for t in targets
    ]
    long = df.select(quoted(id_column).alias(id_column), F.explode(F.array(*parts)).alias("_t"))
    return long.select(id_column, "_t.column_name", "_t.raw_value", "_t.value_key").where(
        F.col("value_key").isNotNull()
    )


def column_keys(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """The long ``(column_name, raw_value)`` table of non-null keys of every target, repeats kept.

    Non-string targets give no rows. Only the target columns are read.
    """
    require_columns(df, targets)
    fields = {f.name: f.dataType for f in df.schema.fields}
    text_targets = [t for t in targets if isinstance(fields[t], StringType)]
    if not text_targets:
        return df.sparkSession.createDataFrame([], "column_name string, raw_value string")
    parts = [F.struct(F.lit(t).alias("column_name"), text_key(quoted(t)).alias("raw_value")) for t in text_targets]
    long = df.select(F.explode(F.array(*parts)).alias("_t")).select("_t.column_name", "_t.raw_value")
    return long.where(F.col("raw_value").isNotNull())


def distinct_keys(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Distinct ``(column_name, raw_value)`` keys with their row counts (``rows``)."""
    return column_keys(df, targets).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def distinct_text_values(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Distinct keys per target with ``value_rank``, the 1-based code-point position in the column."""
    keys = distinct_keys(df, targets).select("column_name", "raw_value")
    return global_rank(keys, ["raw_value"], group=["column_name"], rank_col="value_rank")


def distinct_cast_values(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Table-mode distinct values: any type cast to text, trimmed of U+0020 only, blanks dropped."""
    require_columns(df, targets)
    parts = [
        F.struct(F.lit(t).alias("column_name"), F.trim(quoted(t).cast("string")).alias("raw_value"))
        for t in targets
    ]
    long = df.select(F.explode(F.array(*parts)).alias("_t")).select("_t.column_name", "_t.raw_value")
    return long.where(F.col("raw_value").isNotNull() & (F.col("raw_value") != "")).distinct()


def assign_batches(keys: DataFrame, batch_size: int, rank_col: str = "_value_rank") -> DataFrame:
    """Cut each column's keys, in code-point order, into consecutive batches of ``batch_size``.

    ``keys`` holds distinct ``(column_name, raw_value)``. With r the 0-based
    rank within the column, batch_index = r div size + 1 and position =
    r mod size + 1. The result does not depend on partitioning.
    """
    check_batch_size(batch_size, None)
    ranked = global_rank(keys, ["raw_value"], group=["column_name"], rank_col=rank_col)
    r = F.col(rank_col) - 1
    return ranked.withColumn("batch_index", (F.floor(r / batch_size) + 1).cast("int")).withColumn(
        "position", (r % batch_size + 1).cast("int")
    ).drop(rank_col)


def batch_requests(batched: DataFrame, hints: dict[str, str | None] | None = None) -> DataFrame:
    """One row per (column_name, batch_index) with the batch's values in order and the column hint.

    A batch holds at most ``batch_size`` values (at most 1000), so collecting
    a batch into one array is bounded.
    """
    grouped = batched.groupBy("column_name", "batch_index").agg(
        F.array_sort(F.collect_list(F.struct("position", "raw_value"))).alias("_items")
    )
    hint_map = F.create_map(*[x for k, v in (hints or {}).items() for x in (F.lit(k), F.lit(v).cast("string"))]) \
        if hints else None
    hint = F.element_at(hint_map, F.col("column_name")) if hint_map is not None else F.lit(None).cast("string")
    return grouped.select(
        "column_name",
        "batch_index",
        F.transform("_items", lambda x: x["raw_value"]).alias("raw_values"),
        hint.alias("column_hint"),
    )


def approx_distinct_values(df: DataFrame, targets: Sequence[str], relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each target's distinct key count (0 for columns without keys)."""
    require_columns(df, targets)
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [
        F.approx_count_distinct(text_key(quoted(t), fields[t]), relative_error).cast("double").alias(f"_{i}")
        for i, t in enumerate(targets)
    ]
    one = df.agg(*aggs)
    pairs = [F.struct(F.lit(t).alias("column_name"), F.col(f"_{i}").alias("approx_distinct")) for i, t in enumerate(targets)]
    return one.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column_name", "_p.approx_distinct")


def hot_keys(keys: DataFrame, min_share: float, key_col: str = "raw_value") -> DataFrame:
    """Keys holding at least ``min_share`` of the rows of ``keys``, with exact counts.

    Pass one counts rows per 64-bit hash of the key, so the shuffle carries
    8-byte hashes rather than long texts. Every hot key's hash is hot, so the
    hot hashes (at most 1 / min_share of them) are a complete candidate set;
    pass two counts the candidate keys exactly with a broadcast of that
    bounded set. Output: key, ``rows`` and ``share`` of the total.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    hashed = keys.select(F.col(key_col).alias("_key"), F.xxhash64(key_col).alias("_h"))
    per_hash = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    # The total is a scalar subquery: one number, no join with the per-hash counts.
    total = per_hash.agg(F.sum("_n")).scalar()
    candidates = per_hash.where(F.col("_n") >= total * min_share)
    # At most 1 / min_share hashes qualify: a proven bound for the broadcast below.
    exact = hashed.join(F.broadcast(candidates.select("_h")), "_h").groupBy("_key").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return exact.where(F.col("rows") >= total * min_share).select(
        F.col("_key").alias(key_col),
        F.col("rows"),
        (F.col("rows") / total).alias("share"),
    )
