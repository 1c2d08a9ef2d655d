"""Mix sources to target weights by repeating and leaving out whole documents.

Every document of a source should appear ``target / source_size`` times. The
whole part is taken as copies; the fraction is rounded by the pivotal method:
two documents with fractional chances transfer mass at random, in words, until
one of them is a whole copy or none, and the other goes on. The transfer keeps
both the expected copies of each document and the words of the source, so a
source ends within one document of its target. Small groups of a source are
rounded where they lie, and what is left of them meets in a reduction tree. If the
last document of a source was a long one, a few shorter ones make up for it.

Only DataFrame functions are used; random numbers are hashes of the documents
that meet, so a rerun or a retried task decides alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.session import materialize

GROUP = 100
OFFERS = 50
KEY = ("source", "doc_id", "size")


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and the controls 0x09 to 0x0D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], cap: int) -> DataFrame:
    """Target words of each source (source, source_size): all words shared by weight.

    Weights repeat over the sources in code-point order, null last. No target
    exceeds ``cap`` times its source; the excess is shared out again by weight.
    That is a common level per unit of weight. Taken in order of how soon a
    source is full, the level rises while the sources before are full and falls
    after, so it is the largest one. The table has one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    full = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * cap)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    levelled = full.withColumn("level", level)
    target = F.least(F.max("level").over(everything) * F.col("weight"), F.col("cap").cast("double"))
    return levelled.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with value computed once."""
    return F.transform(F.array(value), body)[0]


def _unit(u: Column, chance: Column) -> Column:
    return F.struct(u["doc_id"].alias("doc_id"), u["size"].alias("size"), u["words"].alias("words"), chance.alias("chance"))


def _meet(seed: int):
    """One pivotal step between the group's open document and the next one."""

    def step(state: Column, new: Column) -> Column:
        old = state["open"]
        rise = F.least((1 - old["chance"]) * old["words"], new["chance"] * new["words"])
        fall = F.least(old["chance"] * old["words"], (1 - new["chance"]) * new["words"])
        draw = F.pmod(F.xxhash64(old["doc_id"], old["size"], new["doc_id"], new["size"], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)

        def settle(m: Column) -> Column:
            up = m["draw"] * (m["rise"] + m["fall"]) < m["fall"]
            old_done = F.when(up, (1 - old["chance"]) * old["words"] <= new["chance"] * new["words"]).otherwise(
                old["chance"] * old["words"] <= (1 - new["chance"]) * new["words"])
            moved = F.when(up, m["rise"]).otherwise(-m["fall"])
            open_now = F.when(old_done, _unit(new, new["chance"] - moved / new["words"])).otherwise(_unit(old, old["chance"] + moved / old["words"]))
            done = F.when(old_done, _unit(old, up.cast("double"))).otherwise(_unit(new, (~up).cast("double")))
            return F.struct(open_now.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

        return _let(F.struct(rise.alias("rise"), fall.alias("fall"), draw.alias("draw")), settle)

    return step


def _round(units: DataFrame, seed: int) -> DataFrame:
    """Fold each group (source, place) of units: one stays open, all others become whole."""
    # Largest first: the document left open at the end, whose rounding costs words, is then a small one.
    listed = F.sort_array(F.collect_list(F.struct((-F.col("words")).alias("order"), "doc_id", "size", "words", "chance")))
    kind = "array<struct<doc_id:bigint,size:bigint,words:bigint,chance:double>>"
    start = F.struct(F.col("units")[0].alias("open"), F.array().cast(kind).alias("done"))
    rest = F.slice("units", F.lit(2), F.size("units"))
    return units.groupBy("source", "place").agg(F.transform(listed, lambda u: _unit(u, u["chance"])).cast(kind).alias("units")).select(
        "source", "place", F.aggregate(rest, start, _meet(seed)).alias("state"))


def _make_up(mixed: DataFrame, cap: int, seed: int) -> DataFrame:
    """Documents that get one copy more or less (``move``) so that each source comes near its target.

    Of each source and narrow range of sizes, ``OFFERS`` documents offer themselves for
    either direction. They are gone through from the longest to the shortest, and each
    one that fits into what is still missing (or too much) is taken.
    """
    words = F.sum("size").alias("words")
    units = mixed.where("size > 0").groupBy(*KEY, "copies", "target").agg(words)
    missing = units.groupBy("source").agg((F.max("target") - F.sum(F.col("copies") * F.col("words"))).alias("gap")).select(F.col("source").alias("_s"), "gap")
    offers = units.withColumn("move", F.explode(F.array(F.lit(1), F.lit(-1)))).where((F.col("copies") + F.col("move")).between(0, cap))
    alike = Window.partitionBy("source", "move", F.floor(8 * F.log2("words"))).orderBy(F.xxhash64("doc_id", "size", F.lit(seed)), "doc_id", "size")
    drawn = offers.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= OFFERS)
    offers = drawn.select("source", F.struct("words", "doc_id", "size", "move").alias("offer"))
    listed = offers.groupBy("source").agg(F.sort_array(F.collect_list("offer"), asc=False).alias("offers"))
    kind = listed.schema["offers"].dataType

    def take(state: Column, offer: Column) -> Column:
        fits = (state["left"] * offer["move"] > 0) & (offer["words"] <= F.abs(state["left"]))
        left = F.when(fits, state["left"] - offer["words"] * offer["move"]).otherwise(state["left"])
        return F.struct(left.alias("left"), F.when(fits, F.concat(state["taken"], F.array(offer))).otherwise(state["taken"]).alias("taken"))

    start = F.struct(F.col("gap").cast("double").alias("left"), F.array().cast(kind).alias("taken"))
    closed = listed.join(missing, F.col("source").eqNullSafe(F.col("_s"))).select("source", F.explode(F.aggregate("offers", start, take)["taken"]).alias("_t"))
    return closed.select("source", "_t.doc_id", "_t.size", "_t.move")


def mix_sources(docs: DataFrame, weights: list[int], cap: int = 3, seed: int = 7) -> DataFrame:
    """doc_id, size, source_size, target, taken, source and copies for every row of ``docs``.

    ``docs`` has doc_id, source and text; other columns are ignored. size counts
    words, copies says how often the mix takes the document and taken is their
    product. A null or blank text has size 0 and is kept once, as it costs no
    words. Rows equal in doc_id, source and size are decided together. Null
    sources form one source.
    """
    sized = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    largest = sources.agg(F.max("rows")).first()[0] or 0
    targets = materialize(source_targets(sources, weights, cap))
    rate = F.col("target") / F.col("source_size")
    joined = sized.where("size > 0").groupBy(*KEY).agg(F.sum("size").alias("words")).join(
        targets.select(F.col("source").alias("s"), rate.alias("rate")).where("source_size > 0"), F.col("source").eqNullSafe(F.col("s")))
    groups = -(-largest // GROUP)
    open_units = joined.select(*KEY, "words", (F.col("rate") - F.floor("rate")).alias("chance"), F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(max(1, groups))).alias("place"))
    decided = []
    while True:
        level = materialize(_round(open_units, seed + len(decided)))
        decided.append(level.select("source", F.explode("state.done").alias("u")))
        if groups <= 1:
            last = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52) < F.col("state.open.chance")
            decided.append(level.select("source", _unit(F.col("state.open"), last.cast("double")).alias("u")))
            break
        groups = -(-groups // GROUP)
        open_units = level.select("source", "state.open.*", F.pmod("place", F.lit(groups)).alias("place"))
    extra = decided[0]
    for part in decided[1:]:
        extra = extra.unionAll(part)
    extra = extra.select(F.col("source").alias("s"), F.col("u.doc_id").alias("d"), F.col("u.size").alias("n"), F.col("u.chance").cast("long").alias("extra"))
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("size") == F.col("n"))
    rows = sized.join(extra, same, "left").drop("s").join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.try_divide("target", "source_size")) + F.col("extra")).cast("long")
    mixed = materialize(rows.select(*KEY, "source_size", "target", copies.alias("copies")))
    moved = _make_up(mixed, cap, seed).select(F.struct("source", "doc_id", "size").alias("_moved"), "move")
    closed = mixed.join(moved, F.struct(*KEY) == F.col("_moved"), "left").withColumn("copies", F.col("copies") + F.coalesce("move", F.lit(0)))
    return closed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def repeat_documents(docs: DataFrame, weights: list[int], cap: int = 3, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with their own columns."""
    chosen = mix_sources(docs, weights, cap, seed).select(F.struct(*KEY).alias("_mix_key"), F.col("copies").alias("_mix_copies")).distinct()
    key = F.struct(F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"), word_count(F.col("text")).alias("size"))
    joined = docs.withColumn("_mix_own", key).join(chosen, F.col("_mix_own") == F.col("_mix_key"))
    return joined.withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), F.col("_mix_copies").cast("int")))).select(*(docs[c] for c in docs.columns))
