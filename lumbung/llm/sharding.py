"""Shuffle a corpus into shards in two passes.

The first pass scatters rows into memory-sized buckets by a seeded hash; the
second shuffles each bucket in memory (Fisher-Yates) and numbers its rows after
those of the buckets before it. The shard follows from the document key and the
shard count by highest random weight, so one more shard only takes rows to
itself and moves none between the others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lumbung.session import materialize

BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int) -> Column:
    """The shard whose hash with the key is largest."""
    drawn = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(key, s).alias("h"), s.alias("s")))
    return F.array_max(drawn)["s"].cast("int")


def _shuffle_bucket(seed: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Fisher-Yates over one bucket; rows are put in a fixed order first, so a retried task repeats it."""

    def run(key: tuple, bucket: pa.Table, offset: pa.Table) -> pa.Table:
        fixed = bucket.select(["hash"]).append_column("i", pa.array(np.arange(len(bucket))))
        order = fixed.sort_by([("hash", "ascending"), ("i", "ascending")]).column("i").to_numpy()
        order = order[np.random.default_rng([seed, key[0].as_py(), key[1].as_py()]).permutation(len(bucket))]
        slot = offset.column("before")[0].as_py() + np.arange(len(bucket))
        return bucket.select(["row", "shard"]).take(order).append_column("slot", pa.array(slot, pa.int64()))

    return run


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 11, key: str = "doc_id") -> DataFrame:
    """``docs`` with two more columns: shard, and slot, the row's place in it from 0 without gaps.

    Whole rows are moved once, into buckets that fit a task. Null keys share a
    shard. Equal rows are interchangeable. Columns named shard or slot in
    ``docs`` are replaced; any other name is kept. An empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    strings = [f.name for f in docs.schema.fields if f.dataType.typeName() in ("string", "binary")]
    width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c in strings), F.lit(8 * len(docs.columns)))
    total = docs.select(F.sum(width)).first()[0] or 0
    buckets = 1 + total // (shards * BUCKET_BYTES)
    plain = [F.col(f"`{f.name}`") for f in docs.schema.fields if "map" not in f.dataType.simpleString()]
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    dealt = docs.select(whole.alias("row"), shard_of(F.col(key), shards).alias("shard"), F.xxhash64(*plain, F.lit(seed)).alias("hash"))
    dealt = dealt.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    counts = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = materialize(counts.select("shard", "bucket", before.alias("before")))
    out = StructType([*dealt.select("row", "shard").schema.fields, StructField("slot", LongType())])
    placed = dealt.groupBy("shard", "bucket").cogroup(offsets.groupBy("shard", "bucket")).applyInArrow(_shuffle_bucket(seed), out)
    return placed.select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 11) -> None:
    """Write the shuffled corpus to ``path``, one folder per shard, rows in slot order within each file."""
    placed = shuffle_into_shards(docs, shards, seed)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
