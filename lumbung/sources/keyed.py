"""A stored table with one row per key, updated in place bucket by bucket.

Rows lie in buckets by their key. An update reads and writes only the buckets that
its keys fall into, and a lookup reads only those where its keys can be. An update
writes new copies of its buckets and then, as its last step, adds one entry per
bucket to a small log that says which copy is current. So a run that stops midway
leaves the table as it was, and readers never see half an update.

Replaced copies stay in the folder; ``current_files`` tells which ones are in use.
One update may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.session import materialize

LOG = "bucket long, update_number long, copy string"


def hashed(buckets: int) -> Callable[..., Column]:
    """Spread keys evenly over a fixed number of buckets."""
    return lambda *keys: F.pmod(F.xxhash64(*keys), F.lit(buckets))


def ranges(size: int) -> Callable[..., Column]:
    """Buckets of ``size`` consecutive numbers: new events with rising ids touch only the last ones."""
    return lambda key: F.floor(key / F.lit(size))


class KeyedTable:
    """One row per ``keys`` under ``folder``, with the columns of ``schema``; the newest version of a row stays.

    ``newest`` names the columns that order versions, nulls first. Of versions equal in them,
    one from a later update wins. The order of updates, and repeating one, changes nothing else.
    ``bucket`` computes a row's bucket from its keys and must stay the same for the life of the table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str], newest: Sequence[str], bucket: Callable[..., Column]
    ) -> None:
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.keys, self.newest = list(keys), list(newest)
        self.bucket = F.coalesce(bucket(*(F.col(k) for k in keys)).cast("long"), F.lit(-1))
        # An empty part makes the log of a new table readable.
        spark.createDataFrame([], LOG).write.mode("ignore").parquet(f"{self.folder}/log/part=new")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG).parquet(f"{self.folder}/log")

    def current_files(self, buckets: DataFrame | None = None) -> list[str]:
        """Folders of the current copies, of all buckets or those in ``buckets`` (bucket); at most one for each."""
        current = self._log().groupBy("bucket").agg(F.max_by("copy", "update_number").alias("copy"))
        wanted = current if buckets is None else current.join(buckets, "bucket", "left_semi")
        return [f"{self.folder}/{r['copy']}/bucket={r['bucket']}" for r in wanted.orderBy("bucket").collect()]

    def _read(self, files: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*files) if files else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._read(self.current_files())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows whose keys are in ``keys``, read from the buckets where they can be."""
        files = self.current_files(keys.select(self.bucket.alias("bucket")).distinct())
        return self._read(files).join(keys.select(self.keys).distinct(), self.keys, "left_semi")

    def upsert(self, rows: DataFrame) -> int:
        """Merge ``rows`` (several per key may come) into their buckets; returns how many buckets were written."""
        names = self.spark.createDataFrame([], self.schema).columns
        new = materialize(self._newest(rows.select(names).withColumn("_later", F.lit(1))))
        touched = materialize(new.select(self.bucket.alias("bucket")).distinct())
        stored = self._read(self.current_files(touched)).withColumn("_later", F.lit(0))
        merged = self._newest(stored.unionByName(new.withColumn("_later", F.lit(1)))).withColumn("bucket", self.bucket)
        copy = f"copy-{uuid.uuid4().hex}"
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.folder}/{copy}")
        number = (self._log().agg(F.max("update_number")).first()[0] or 0) + 1
        entries = touched.select("bucket", F.lit(number).cast("long").alias("update_number"), F.lit(copy).alias("copy"))
        # One file appears under its name as a whole, and with it the update.
        entries.coalesce(1).write.parquet(f"{self.folder}/log/part={copy}")
        return touched.count()

    def _newest(self, rows: DataFrame) -> DataFrame:
        """One row per key; versions are compared within each task first, so a key with very many of them is no hot key."""
        rest = [c for c in rows.columns if c not in (*self.keys, "_later")]
        won = F.max_by(F.struct(*rest), F.struct(*self.newest, "_later")).alias("_won")
        kept = rows.groupBy(*self.keys).agg(won).select(*self.keys, "_won.*")
        return kept.select(*(c for c in rows.columns if c != "_later"))
