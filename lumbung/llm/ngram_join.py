"""Similarity join of texts on word n-grams, with exact Jaccard similarity.

Rare-first prefix filtering: if two sets reach the threshold, the rarest
``n - ceil(t * n) + 1`` n-grams of each must share one. The global order puts
a fixed hash range of n-grams first, ordered by exact document frequency, and
all others after it by hash. Only the range has to be counted over the corpus;
it is a few times wider than a prefix, so prefixes rarely leave it.

N-grams of frequency one come first and match nothing, so a text with enough
of them has no partner and leaves the join before any text is moved. What is
left is joined on its prefix n-grams, still without texts: the sets that look up
one n-gram meet there, and the length, positional and suffix filters say which
pairs may reach the threshold. The suffix filter bounds the overlap of two sets
by how many n-grams each has in every 64th of the hash range. An n-gram that
very many sets look up is dealt to tiles, so no task gets all of them.

Only texts with such a partner are moved. Those that partners connect form a
block, in which every pair that is not yet linked through others is compared
once, on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.llm.components import connected_components
from lumbung.llm.packs import Packing, partitions, runs
from lumbung.llm.tokens import mix, shingle_sets, text_pieces
from lumbung.session import materialize, written

COUNTED = Packing({"doc": "i8", "digest": "u8", "size": "i4", "inside": "i4"}, {"gram": "u8"})
REPEATED = Packing({"doc": "i8", "digest": "u8", "size": "i4", "inside": "i4"}, {"gram": "u8", "count": "i4"})
BLOCK_GRAMS = 2_000_000
TILE_SETS = 8_192
DESCRIBED = ["doc_id", "n_shingles", "digest_a", "digest_b", "spread"]


def prefix_length(size: np.ndarray, num: int, den: int) -> np.ndarray:
    """How many of its first n-grams a set must look up: size - ceil(size * num / den) + 1."""
    return size - -(-size * num // den) + 1


def _digest(own: np.ndarray) -> int:
    return int(mix(own).sum()) if len(own) else 0


def _spread(own: np.ndarray) -> np.ndarray:
    """How many n-grams of a set lie in each 64th of the hash range."""
    return np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=64)


def _describe(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, spread = [], [], [], []
            for _, _, data, offsets in text_pieces(batch.column("text")):
                for own in shingle_sets(data, offsets, width):
                    sizes.append(len(own))
                    first.append(_digest(own))
                    second.append(int(mix(own ^ np.uint64(0x5BD1E995)).sum()) if len(own) else 0)
                    spread.append(np.minimum(_spread(own), 255).astype(np.uint8).tobytes())
            digests = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *digests, pa.array(spread, pa.binary())], DESCRIBED)

    return run


def _scatter(width: int, num: int, den: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    limit = np.uint64(min(2**64 - 1, int(2**64 * 2.5 * (1 - num / den))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Equal sets in one batch are sent once, for the smallest doc_id.
            best: dict[int, tuple[int, int, int, np.ndarray]] = {}
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for *_, data, offsets in text_pieces(batch.column("text")):
                for own in shingle_sets(data, offsets, width):
                    doc, digest = next(doc_ids), _digest(own)
                    if digest in best:
                        best[digest] = (min(doc, best[digest][0]), *best[digest][1:])
                    elif len(own):
                        inside = int(np.searchsorted(own, limit))
                        best[digest] = (doc, len(own), inside, own[: max(inside, prefix_length(len(own), num, den))].copy())
            owner = np.repeat(np.arange(len(best)), [len(x[3]) for x in best.values()])
            gram = np.concatenate([np.zeros(0, np.uint64), *(x[3] for x in best.values())])
            table = {name: np.array([x[k] for x in best.values()], np.int64) for k, name in enumerate(("doc", "size", "inside"))}
            table["digest"] = np.array(list(best), np.uint64)
            yield from COUNTED.pack((gram % np.uint64(buckets)).astype(np.int32), owner, table, {"gram": gram})

    return run


def _count(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = COUNTED.unpack(batches)
        order = np.lexsort((got["doc"], got["digest"], got["gram"]))
        got = {name: x[order] for name, x in got.items()}
        one = runs(got["gram"], got["digest"])[:-1]  # equal sets of several tasks count once, for the smallest doc_id
        got = {name: x[one] for name, x in got.items()}
        cuts = runs(got["gram"])
        count = np.repeat(np.diff(cuts), np.diff(cuts))
        got = {name: x[count > 1] for name, x in got.items()}
        digests, at, owner = np.unique(got["digest"], return_index=True, return_inverse=True)
        table = {name: got[name][at] for name in REPEATED.owners}
        bucket = (digests % np.uint64(buckets)).astype(np.int32)[owner]
        yield from REPEATED.pack(bucket, owner, table, {"gram": got["gram"], "count": count[count > 1]})

    return run


def _prefixes(width: int, num: int, den: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    limit = np.uint64(min(2**64 - 1, int(2**64 * 2.5 * (1 - num / den))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = REPEATED.unpack(batches)
        outside = got["gram"] >= limit
        order = np.lexsort((got["gram"], np.where(outside, 0, got["count"]), outside, got["digest"]))
        got, outside = {name: x[order] for name, x in got.items()}, outside[order]
        docs, digests, sizes, first, lists = [], [], [], [], []
        cuts = runs(got["digest"])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            size, inside = int(got["size"][a]), int(got["inside"][a])
            repeated = int((~outside[a:b]).sum())
            single = inside - repeated
            room = prefix_length(size, num, den) - single
            if room > 0:
                docs.append(int(got["doc"][a]))
                digests.append(int(got["digest"][a].view(np.int64)))
                sizes.append(size)
                first.append(single)
                lists.append(got["gram"][a : a + room].view(np.int64))
        arrays = [pa.array(docs, pa.int64()), pa.array(digests, pa.int64()), pa.array(sizes, pa.int64()), pa.array(first, pa.int32()), pa.array(lists, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["node", "digest", "size", "first", "prefix"])

    return run


def _partners(rows: dict[str, np.ndarray], num: int, den: int) -> pa.RecordBatch:
    """Connect the sets that pass the filters in whole tiles; a tile's rows are neighbours, ordered by size."""
    size, part = rows["size"], rows["part"]
    cuts = runs(rows["gram"], rows["i"], rows["j"])
    end = np.repeat(cuts[1:], np.diff(cuts))
    nodes, at = np.unique(rows["node"], return_inverse=True)
    # 255 stands for that many or more, of which the set's size is a safe bound.
    spread = np.where(rows["spread"] == 255, size[:, None], rows["spread"])
    root, step, left = np.arange(len(nodes)), 1, np.arange(len(size))
    while len(left):
        left = left[left + step < end[left]]
        left = left[size[left] * den >= num * size[left + step]]
        x, y = left, left + step
        new = (root[at[x]] != root[at[y]]) & ((rows["i"][x] == rows["j"][x]) | (part[x] != part[y]))
        x, y = x[new], y[new]
        need = -(-num * (size[x] + size[y]) // (num + den))
        close = np.minimum(size[x] - rows["place"][x], size[y] - rows["place"][y]) >= need
        x, y, need = x[close], y[close], need[close]
        close = np.minimum(spread[x], spread[y]).sum(1) >= need
        for a, b in np.unique(np.stack((root[at[x[close]]], root[at[y[close]]])), axis=1).T.tolist():
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root = root[root]
        step += 1
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["a", "b"])


def _meet(num: int, den: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Partners of sorted tiles; only the tile that a batch ends in is held back for the next one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names if name != "spread"}
            rows["spread"] = np.frombuffer(b"".join(batch.column("spread").to_pylist()), np.uint8).reshape(-1, 64)
            rows = {name: np.concatenate((held[name], x)) for name, x in rows.items()} if held else rows
            whole = runs(rows["gram"], rows["i"], rows["j"])[-2] if len(rows["gram"]) else 0
            if whole:
                yield _partners({name: x[:whole] for name, x in rows.items()}, num, den)
            held = {name: x[whole:] for name, x in rows.items()}
        if held:
            yield _partners(held, num, den)

    return run


def possible_partners(prefixes: DataFrame, num: int, den: int) -> DataFrame:
    """Edges (a, b) that connect all sets of ``prefixes`` that may reach the threshold together.

    Sets meet at each n-gram that both look up. A pair that others connect in
    the same task needs no edge of its own, so a group of copies gets about one
    edge for each of its sets and task, not one for each pair.
    """
    lists = prefixes.select("node", "size", "first", "spread", F.posexplode("prefix").alias("at", "gram"))
    wide = written(
        lists.groupBy("gram").count().where(F.col("count") > TILE_SETS).select("gram", F.ceil(F.col("count") / TILE_SETS).cast("int").alias("splits")),
        "wide-ngrams",
    )
    splits = F.coalesce("splits", F.lit(1))
    tiles = (
        lists.join(wide, "gram", "left")
        .withColumn("part", F.pmod(F.xxhash64("node"), splits).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), splits - 1)))
        .select(
            "gram", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
            "size", "node", "part", (F.col("first") + F.col("at")).alias("place"), "spread",
        )
    )
    met = tiles.repartition("gram", "i", "j").sortWithinPartitions("gram", "i", "j", "size")
    return met.mapInArrow(_meet(num, den), "a long, b long")


def _link(width: int, num: int, den: int) -> Callable[[pa.Table], pa.Table]:
    """Compare the texts of one block; returns each linked node with the root of its tree."""

    def run(block: pa.Table) -> pa.Table:
        sets = [s for *_, data, offsets in text_pieces(block.column("text")) for s in shingle_sets(data, offsets, width)]
        right = np.flatnonzero(np.array([_digest(s) for s in sets], np.uint64).view(np.int64) == block.column("digest").to_numpy())
        block, sets = block.take(right), [sets[k] for k in right]  # a repeated doc_id may have joined another text
        nodes = block.column("node").to_pylist()
        sizes = np.array([len(s) for s in sets], np.int64)
        bins = np.stack([_spread(s) for s in sets])
        first, prefix = block.column("first").to_pylist(), block.column("prefix").to_pylist()
        part, cross = np.array(block.column("part").to_pylist()), block.column("i")[0] != block.column("j")[0]
        root = np.arange(len(nodes))
        seen: dict[int, list[tuple[int, int]]] = {}
        for x in np.lexsort((nodes, sizes)).tolist():
            met = [(y, i, j) for i, gram in enumerate(prefix[x], first[x]) for y, j in seen.get(gram, ())]
            for i, gram in enumerate(prefix[x], first[x]):
                seen.setdefault(gram, []).append((x, i))
            if not met:
                continue
            other, at, own = np.array(met).T
            other, back, shared = np.unique(other, return_index=True, return_counts=True)
            need = -(-num * (sizes[x] + sizes[other]) // (num + den))
            keep = sizes[other] * den >= num * sizes[x]
            keep &= np.minimum(sizes[x] - at[back], sizes[other] - own[back]) >= need
            keep &= (part[other] != part[x]) if cross else True
            keep &= root[other] != root[x]
            other, need, shared = other[keep], need[keep], shared[keep]
            close = np.minimum(bins[other], bins[x]).sum(1) >= need
            other, need, shared = other[close], need[close], shared[close]
            likely = np.argsort(-shared, kind="stable")
            for y, least in zip(other[likely].tolist(), need[likely].tolist(), strict=True):
                if root[y] == root[x]:
                    continue
                both = np.sort(np.concatenate((sets[x], sets[y])), kind="stable")
                if int((both[1:] == both[:-1]).sum()) >= least:
                    root[root == max(root[x], root[y])] = min(root[x], root[y])
        moved = [(nodes[k], nodes[r]) for k, r in enumerate(root.tolist()) if k != r]
        return pa.table({"a": pa.array([m[0] for m in moved], pa.int64()), "b": pa.array([m[1] for m in moved], pa.int64())})

    return run


def similar_components(docs: DataFrame, width: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Two texts link when ``den * intersection >= num * union`` of their distinct
    ``width``-word shingles; a text with fewer words is one shingle, and a null,
    empty or blank text has none and links with nothing. component_id is the
    smallest doc_id reachable over links, the own one included. Rows that share
    a doc_id count as one document that has the links of each; rows without a
    doc_id stay, link with nothing and get a null component_id. Other columns of
    ``docs`` are ignored. Needs the shared checkpoint folder.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null")
    parts = partitions(docs)
    sets = materialize(docs.mapInArrow(_describe(width), "doc_id long, n_shingles long, digest_a long, digest_b long, spread binary"))
    classes = sets.where("n_shingles > 0 and doc_id is not null").groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("node"))
    counted = known.mapInArrow(_scatter(width, num, den, 4 * parts), COUNTED.schema).repartition(parts, "bucket")
    repeated = counted.mapInArrow(_count(4 * parts), REPEATED.schema).repartition(parts, "bucket")
    prefixes = materialize(repeated.mapInArrow(_prefixes(width, num, den), "node long, digest long, size long, first int, prefix array<long>"))

    spreads = sets.groupBy(F.col("doc_id").alias("node"), F.col("digest_a").alias("digest")).agg(F.first("spread").alias("spread"))
    blocks = connected_components(possible_partners(prefixes.join(spreads, ["node", "digest"]), num, den))

    members = prefixes.join(blocks, "node")
    weights = members.groupBy("component").agg(F.sum("size").alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    pools = 1 + total // BLOCK_GRAMS + min(parts, total // 100_000)
    splits = F.ceil(F.col("weight") / BLOCK_GRAMS).cast("int")
    dealt = (
        members.join(weights, "component")
        .withColumn("splits", splits)
        .withColumn("part", F.when(F.col("splits") > 1, F.pmod(F.xxhash64("node"), F.col("splits")).cast("int")).otherwise(0))
        .withColumn("pool", F.when(F.col("splits") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(pools))))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)))
        .select("node", "digest", "first", "prefix", "pool", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )
    texts = known.select(F.col("doc_id").alias("node"), "text")
    links = dealt.join(texts, "node").groupBy("pool", "i", "j").applyInArrow(_link(width, num, den), "a long, b long")
    found = connected_components(links)

    classed = classes.join(found, "node", "left").select("digest_a", "digest_b", F.coalesce("component", "node").alias("component"))
    joined = sets.drop("spread").join(classed, ["digest_a", "digest_b"], "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """The rows of ``docs`` without near copies: of each linked group the smallest doc_id stays.

    Rows that repeat a doc_id are one document, of which one row stays. Rows
    without a doc_id all stay.
    """
    groups = similar_components(docs, width, num, den)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    rows = docs.join(kept, F.col("doc_id") == F.col("_kept")).drop("_kept")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    return rows.withColumn("_first", first).where("_first = 1").drop("_first").unionByName(docs.where("doc_id is null"))
