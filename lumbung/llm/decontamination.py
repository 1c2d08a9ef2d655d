"""Find evaluation-benchmark items inside documents with DataFrame functions only.

Windows as long as an item are fingerprinted with a 64-bit SimHash of their
5-word shingles. A multi-index of fingerprint blocks finds every item of that
length within ``RADIUS`` bits: with ``RADIUS + 1`` blocks, two fingerprints
that differ in at most ``RADIUS`` bits agree on one whole block. Each candidate
is then verified by its exact weighted (multiset) shingle similarity. Windows
just at 80 % similarity lie further apart than ``RADIUS`` in up to 4 of 10,000
cases and are missed; exact copies never are.

A window can only reach the threshold if it shares enough shingles with an
item, so only windows that start with shared shingles are fingerprinted, and each is
looked up among the items it shares them with. That leaves out no match and
makes the cost of fingerprints follow the leaks. A window ends with its document,
so a document shorter than an item is one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.session import materialize

WIDTH = 5
RADIUS = 20
BROADCAST_ROWS = 2_000_000


def _shingles(text: Column) -> Column:
    """Hashes of all 5-word shingles in text order; words are lower-cased letters and digits."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.transform(F.array(hashed), lambda h: F.when(
        F.size(h) >= WIDTH,
        F.transform(F.sequence(F.lit(1), F.size(h) - (WIDTH - 1)), lambda i: F.xxhash64(*(F.get(h, i + (k - 1)) for k in range(WIDTH)))),
    ).otherwise(F.array().cast("array<bigint>")))[0]


def _simhash(shingles: Column) -> Column:
    """64-bit SimHash: a bit is set when most shingle hashes have it set; repeated shingles weigh more."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return F.when(ones * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda value, b: value.bitwiseOR(bit(b)))


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into RADIUS + 1 blocks, as (number, bits)."""
    width = 64 // (RADIUS + 1)
    return F.explode(F.array(*(
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, k * width).bitwiseAND(F.lit(2**width - 1)).alias("bits"))
        for k in range(RADIUS + 1)
    )))


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard of two shingle lists: each distinct shingle weighs as often as it occurs."""
    def count(x: Column, g: Column) -> Column:
        return F.size(F.filter(x, lambda h: h == g))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, g: n + F.least(count(a, g), count(b, g)))
    return shared / (F.size(a) + F.size(b) - shared)


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a written table only when its row count is within a fixed bound."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, first_shingle, similarity): documents that hold a benchmark item.

    One row per document and item, for the most similar window (the first on
    ties); ``percent`` is the least similarity. ``docs`` has doc_id and text,
    ``benchmark`` item_id and text; other columns are ignored. Null and empty
    texts, rows without an id and items of fewer than five words match nothing.
    Rows that share a doc_id are matched one by one and reported together.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    items = materialize(
        benchmark.where("item_id is not null and text is not null")
        .select("item_id", _shingles(F.col("text")).alias("item"))
        .where(F.size("item") > 0).distinct()
        .withColumn("length", F.size("item")).withColumn("item_print", _simhash(F.col("item")))
    )
    grams = materialize(items.select("item_id", "length", F.posexplode("item").alias("at", "gram")))

    found = texts.select("doc_id", F.posexplode(_shingles(F.col("text"))).alias("pos", "gram")).join(_small(grams), "gram")
    # At the least similarity, even a window that is wholly inside the item holds this share of it.
    least = F.ceil(F.col("length") * percent / 100)
    # No window is more similar than the best one that starts where a run of shared shingles does.
    run_starts = F.array_except("held", F.transform("held", lambda pos: pos + 1))
    starts = (
        found.groupBy("doc_id", "item_id", "length", "pos").agg(F.count("*").alias("hits"))
        .groupBy("doc_id", "item_id", "length").agg(F.sum("hits").alias("hits"), F.collect_set("pos").alias("held"))
        .where(F.col("hits") >= least).withColumn("starts", run_starts)
        .groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "length", "starts")).alias("places"))
    )
    starts = materialize(starts)

    windows = (
        texts.join(_small(starts), "doc_id")
        .select("doc_id", "places", _shingles(F.col("text")).alias("all"))
        .select("doc_id", F.explode(F.array_distinct(F.flatten(F.transform("places", lambda p: F.transform(
            p["starts"], lambda s: F.struct(s.alias("start"), p["item_id"].alias("item_id"), p["length"].alias("length"))))))).alias("w"), "all")
        .select("doc_id", "w.*", F.slice("all", F.col("w.start") + 1, F.col("w.length")).alias("window"))
    )
    windows = materialize(windows.withColumn("print", _simhash(F.col("window"))))
    indexed = items.select("item_id", "item", "item_print", _blocks(F.col("item_print")).alias("b"))
    near = (
        windows.select("*", _blocks(F.col("print")).alias("b"))
        .join(_small(materialize(indexed)), ["item_id", "b"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .dropDuplicates(["doc_id", "start", "item_id", "print", "item_print"])
    )
    scored = near.withColumn("similarity", _similarity(F.col("window"), F.col("item"))).where(F.col("similarity") * 100 >= percent)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back")))
    return scored.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("first_shingle"), F.col("best.similarity").alias("similarity"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without an id stay."""
    leaked = materialize(benchmark_leaks(docs, benchmark, percent).select("doc_id").distinct())
    return docs.join(_small(leaked), "doc_id", "left_anti").select(*docs.columns)
