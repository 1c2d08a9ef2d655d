"""The prefix trie of a set of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of those turns. A node
is named by a 128-bit hash of its turns, which is built up along the conversation.

Subtree totals are worked out by time-forward processing: nodes are sorted by falling
depth, and each sends its total to its parent through a priority queue that spills
to disk, so a parent has heard from all its children when its turn comes. This runs in
shards that hold whole conversations, or stretches of very long ones. A node's own
value counts in one conversation only, the smallest that has it. So the totals that
shards find for the nodes they share, from the root down, are parts that add up.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.operators.joins import find_hot_keys, lookup_join
from lumbung.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
STRETCH = 4096
QUEUED_IN_MEMORY = 200_000
IDS_PER_BLOCK = 16_384


class SpillingQueue:
    """Priority queue; when ``limit`` entries are in memory, they go to disk as a sorted run."""

    def __init__(self, limit: int) -> None:
        self.limit = limit
        self.entries: list[tuple] = []
        self.runs: list[tuple] = []  # (next entry, number, rest of the run)
        self.spills = 0

    def push(self, entry: tuple) -> None:
        if len(self.entries) >= self.limit:
            self._spill()
        heapq.heappush(self.entries, entry)

    def _spill(self) -> None:
        run = tempfile.TemporaryFile()  # has no name and goes with the task
        for entry in sorted(self.entries):
            pickle.dump(entry, run)
        run.seek(0)
        self.entries = []
        self.spills += 1
        self._advance(self.spills, run)

    def _advance(self, number: int, run) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(run), number, run))
        except EOFError:
            run.close()

    def pop_equal(self, key: tuple) -> Iterator[tuple]:
        """Take out the entries whose first item is ``key``; smaller ones must be gone already."""
        while self.entries and self.entries[0][0] == key:
            yield heapq.heappop(self.entries)
        while self.runs and self.runs[0][0][0] == key:
            entry, number, run = heapq.heappop(self.runs)
            self._advance(number, run)
            yield entry


def pass_to_parents(limit: int = QUEUED_IN_MEMORY, stretch: int = STRETCH) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Subtree totals of one shard. Rows: depth, node (a, b), parent (pa, pb), leaves, saved; deepest first, then by node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(limit)
        now, parent, leaves, saved = None, None, 0, 0

        def finish() -> tuple:
            # The top of a stretch has no parent here: what lies below it was added further up beforehand.
            if -now[0] % stretch:
                queue.push(((now[0] + 1, *parent), leaves, saved))
            return now[1], now[2], leaves, saved

        for batch in batches:
            done = []
            for depth, a, b, up_a, up_b, own_leaves, own_saved in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != (-depth, a, b):
                    if now is not None:
                        done.append(finish())
                    now, parent, leaves, saved = (-depth, a, b), None, 0, 0
                    for _, more_leaves, more_saved in queue.pop_equal(now):
                        leaves, saved = leaves + more_leaves, saved + more_saved
                leaves, saved = leaves + own_leaves, saved + own_saved
                parent = parent if up_a is None else (up_a, up_b)
            yield _totals(done)
        yield _totals([] if now is None else [finish()])

    return run


def _totals(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "leaves", "saved"])


def _running(rows: DataFrame, piece: str, order: list[Column], values: dict[str, tuple[Callable, Callable, Column]]) -> DataFrame:
    """Add running aggregates along each conversation, one ``piece`` of it per task.

    ``values``: name -> (aggregate, how two of its results combine, column). Pieces follow
    each other in ascending order; what earlier ones hold is joined on, which concerns
    only conversations of more than one piece.
    """
    until_here = Window.partitionBy("conv_id", piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv_id", piece).agg(*(total(c).alias(name) for name, (total, _, c) in values.items()))
    carried = pieces.select("conv_id", piece, *(total(name).over(earlier).alias(f"_{name}") for name, (total, _, _) in values.items()))
    carried = carried.where(F.col(f"_{next(iter(values))}").isNotNull())
    own = rows.withColumns({name: total(c).over(until_here) for name, (total, _, c) in values.items()})
    joined = own.join(carried, ["conv_id", piece], "left")
    both = {name: combine(F.col(name), F.coalesce(f"_{name}", F.lit(0))) for name, (_, combine, _) in values.items()}
    return joined.withColumns(both).drop(*(f"_{name}" for name in values))


def _steps(turns: DataFrame, conversations: DataFrame, stretch: int) -> DataFrame:
    """One row per conversation and depth, from 0: conv_id, depth, stretch, node (a, b), parent (pa, pb), words of the last turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / stretch), F.lit(-(1 << 62))).alias("piece"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")]
    numbered = _running(hashed, "piece", order, {"depth": (F.sum, lambda p, q: p + q, F.lit(1))}).drop("piece", "turn")
    roots = conversations.select("conv_id").union(turns.select("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    rows = numbered.unionByName(roots.select("conv_id", *(zero.alias(c) for c in ("x", "y", "words", "depth"))))
    # A turn's share of the node name depends on its depth, so the same turns in another order make another name.
    share = {name: F.when(F.col("depth") > 0, F.xxhash64(F.lit(k), "depth", "x", "y")).otherwise(0) for k, name in enumerate(("sa", "sb"))}
    placed = rows.withColumns(share).withColumn("stretch", F.floor(F.col("depth") / stretch))

    def xor(p: Column, q: Column) -> Column:
        return p.bitwiseXOR(q)

    named = _running(placed, "stretch", [F.col("depth")], {"a": (F.bit_xor, xor, F.col("sa")), "b": (F.bit_xor, xor, F.col("sb"))})
    up = [F.when(F.col("depth") > 0, xor(F.col(c), F.col(f"s{c}"))).alias(f"p{c}") for c in ("a", "b")]
    return named.select("conv_id", "depth", "stretch", "a", "b", *up, "words")


def _subtree_totals(steps: DataFrame, nodes: DataFrame, stretch: int) -> DataFrame:
    """Per node (a, b): childless nodes and saved words in its subtree."""
    own = nodes.select("conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    values = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("leaves", "saved")]
    valued = steps.drop("words").join(own, ["conv_id", "depth"], "left").select(*steps.drop("words").columns, *values)
    # What lies below a stretch of a long conversation reaches the last node above it as one sum.
    below = Window.partitionBy("conv_id").orderBy(F.col("stretch").desc())
    lower = valued.where("stretch > 0").groupBy("conv_id", "stretch").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    lower = lower.select("conv_id", "stretch", *(F.sum(c).over(below).alias(c) for c in ("leaves", "saved")))
    tops = valued.where(f"stretch > 0 and depth % {stretch} = 0").select("conv_id", "stretch", "depth", "pa", "pb")
    none = F.lit(None).cast("long")
    carried = tops.join(lower, ["conv_id", "stretch"]).select(
        "conv_id", (F.col("depth") - 1).alias("depth"), (F.col("stretch") - 1).alias("stretch"),
        F.col("pa").alias("a"), F.col("pb").alias("b"), none.alias("pa"), none.alias("pb"), "leaves", "saved",
    )
    shards = valued.unionByName(carried).repartition("conv_id", "stretch").sortWithinPartitions(F.col("depth").desc(), "a", "b")
    parts = shards.select("depth", "a", "b", "pa", "pb", "leaves", "saved").mapInArrow(pass_to_parents(stretch=stretch), "a long, b long, leaves long, saved long")
    return parts.groupBy("a", "b").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from blocks of them in ascending order."""
    now, digest = None, None

    def close() -> pa.RecordBatch:
        row = [] if now is None else [(*now, digest.hexdigest())]
        return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), r, strict=True)) for r in row], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now == (a, b):
                digest.update(b",")
            else:
                yield close()
                now, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
    yield close()


def _ending_digests(steps: DataFrame) -> DataFrame:
    """Per node where conversations end: digest of their ids. Ids are joined in blocks of a bounded range first."""
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("_end")).select("conv_id", "_end.a", "_end.b")
    block = F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = last.groupBy("a", "b", block).agg(joined.alias("ids"))
    return blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").mapInArrow(_digest_ids, "a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = STRETCH) -> DataFrame:
    """One row per node of the prefix trie of ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of first turns (role and text); the root has none.
    Its members are the conversations that begin with it. Columns: conv_id (the
    smallest member), depth, parent_conv_id (null at the root), n_convs, n_children,
    n_leaves (childless nodes of the subtree, the node included), saved_tokens (words
    that need no second pass when shared turns are processed once, over the subtree)
    and ends_sha256 (digest of the ascending, comma-joined ids of the members that end here).

    Turns are ordered by ``turn``, null first; ties follow by a hash of their content, and
    repeated rows count as turns of their own. Null roles and texts are empty. Rows
    without conv_id belong to no conversation and are left out. ``conversations`` (conv_id) adds
    conversations without turns. Other columns may have any name. Without any
    conversation there is no node. ``stretch`` is the longest part of a conversation
    that one task has to take as a whole.
    """
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    known = turns if conversations is None else conversations.where("conv_id is not null")
    steps = materialize(_steps(turns, known.select(F.col("conv_id").cast("long").alias("conv_id")), stretch))
    same = [F.min(c).alias(c) for c in ("conv_id", "depth", "pa", "pb", "words")]
    plain = steps.groupBy("a", "b").agg(F.count("*").alias("n_convs"), *same)
    children = plain.where("depth > 0").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = materialize(plain.join(children, ["a", "b"], "left").na.fill(0, ["n_children"]))
    # The root and popular openings have very many children, so looking up their parent is spread.
    keyed = nodes.withColumn("_up", F.when(F.col("depth") > 0, F.struct("pa", "pb")))
    parents = nodes.where("n_children > 0").select(F.struct(F.col("a").alias("pa"), F.col("b").alias("pb")).alias("_node"), F.col("conv_id").alias("parent_conv_id"))
    placed = lookup_join(keyed, "_up", parents, "_node", hot=find_hot_keys(keyed, "_up"))
    full = placed.join(_subtree_totals(steps, nodes, stretch), ["a", "b"]).join(_ending_digests(steps), ["a", "b"], "left")
    nobody = hashlib.sha256().hexdigest()
    return full.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256")
    )
