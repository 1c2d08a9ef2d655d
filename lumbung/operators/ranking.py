"""Exact 1-based ranks over a whole table without a single-partition window or a copy of the table.

``row_number()`` over an unpartitioned window moves every row into one task,
and partitioning the window by a column still gives one task per group. Here
the order is cut into ranges of about equal size, with bounds taken from a
hash sample of the sort keys. Rows are numbered within their range, and a small
table of counts (one row per range and group) supplies the offsets.

The order is total: rows tied in the sort key follow by a hash of the whole row.
So a rank depends on the rows alone, not on the ranges or on how tasks ran, and
the plan can be evaluated again without a written copy. It also spreads rows of
one hot sort key over several ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

ROWS_PER_RANGE = 200_000
SAMPLED_PER_RANGE = 20


def row_hash(df: DataFrame) -> Column:
    """Hash of a row's content; map and variant values, which Spark cannot hash, are left out."""
    plain = [F.col("`" + f.name.replace("`", "``") + "`") for f in df.schema.fields if not isinstance(f.dataType, (MapType, VariantType))]
    return F.xxhash64(*plain) if plain else F.lit(0).cast("bigint")


def _range_bounds(keyed: DataFrame, names: list[str], rows: int, ranges: int) -> Column:
    """Sorted array of ``ranges - 1`` keys or about as many, that cut the rows into even ranges."""
    share = min(1.0, SAMPLED_PER_RANGE * ranges / rows)
    drawn = F.pmod(F.xxhash64(*names, F.lit("range bounds")), F.lit(1 << 30)) < int(share * (1 << 30))
    every = max(1, int(share * rows / ranges))
    # The sample has a few thousand keys at most, whatever the size of the table.
    numbered = keyed.select(*names).where(drawn).withColumn("_n", F.row_number().over(Window.orderBy(*names)))
    types = [keyed.schema[n].dataType for n in names]
    bounds = numbered.where(F.col("_n") % every == 0).orderBy("_n").select(*names).collect()
    return F.array(*(F.struct(*(F.lit(v).cast(t).alias(n) for v, t, n in zip(b, types, names, strict=True))) for b in bounds))


def _range_of(key: Column, bounds: Column, ranges: int) -> Column:
    """How many bounds the key reaches, by binary search."""
    start = F.struct(F.lit(0).alias("low"), F.size(bounds).alias("high"))

    def halve(s: Column, _step: Column) -> Column:
        middle = F.floor((s["low"] + s["high"]) / 2).cast("int")
        reached = F.coalesce(F.get(bounds, middle) <= key, F.lit(False))
        low = F.when((s["low"] < s["high"]) & reached, middle + 1).otherwise(s["low"])
        high = F.when((s["low"] < s["high"]) & ~reached, middle).otherwise(s["high"])
        return F.struct(low.alias("low"), high.alias("high"))

    steps = F.sequence(F.lit(1), F.lit((2 * ranges).bit_length() + 1))
    return F.aggregate(steps, start, halve, lambda s: s["low"])


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    rank_col: str = "rank",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ascending ``order`` (nulls last) within ``group``.

    Rows tied in ``order`` receive distinct consecutive ranks that follow from
    their content. ``group`` columns are never null and restart the numbering.
    ``df`` is read several times, so an expensive one should be written first.
    """
    keys: dict[str, Column] = {f"_rank_g{i}": F.col(g) for i, g in enumerate(group)}
    for i, c in enumerate(order):
        value = F.col(c) if isinstance(c, str) else c
        keys |= {f"_rank_n{i}": value.isNull(), f"_rank_v{i}": value}
    keys["_rank_tie"] = row_hash(df)
    names = list(keys)
    keyed = df.withColumns(keys)
    rows = df.count()
    ranges = min(1 + rows // rows_per_range, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if ranges > 1:
        bounds = _range_bounds(keyed, names, rows, ranges)
        keyed = keyed.withColumn("_rank_range", _range_of(F.struct(*names), bounds, ranges))
    else:
        keyed = keyed.withColumn("_rank_range", F.lit(0))
    place = F.row_number().over(Window.partitionBy(*group, "_rank_range").orderBy(*names))
    if ranges == 1:
        return keyed.withColumn(rank_col, place.cast("bigint")).drop(*names, "_rank_range")
    counts = keyed.groupBy(*group, "_rank_range").agg(F.count(F.lit(1)).alias("_rank_rows"))
    before = Window.partitionBy(*group).orderBy("_rank_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_rank_range", F.coalesce(F.sum("_rank_rows").over(before), F.lit(0)).alias("_rank_before"))
    # One row per range and group: bounded by the shuffle partitions and the groups, so broadcasting it is safe.
    # Every row has its offset; as a left join, Spark adds no null check that would search the range twice.
    placed = keyed.withColumn("_rank_place", place).join(F.broadcast(offsets), [*group, "_rank_range"], "left")
    ranked = placed.withColumn(rank_col, F.col("_rank_before") + F.col("_rank_place"))
    return ranked.select(*df.columns, rank_col)
