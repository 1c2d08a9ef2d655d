"""Remove passages that already occur earlier in the corpus.

A passage is any byte string of ``LENGTH`` bytes. Two equal passages have the
same lowest-hashed 32-byte string inside, their anchor, so comparing what lies
around equal anchors finds every repeat without sorting all suffixes at once:

1. Each text names its anchors, each with the stretch of text that holds the
   passages anchored there. Equal stretches meet by hash; all but the earliest
   are repeats in full. This already settles the inside of copied text.
2. Where one anchor stands in different stretches, copied text begins or ends.
   These stretches become an enhanced suffix array: their suffixes in order,
   with the length each shares with the next. A stack scan reads off the tree of
   common-prefix intervals. An interval whose members have different bytes to
   the left is a maximal repeat, with all its occurrences; the others only
   repeat part of a longer one.

An anchor may have more stretches than one array should hold: the edge of a passage
that a large share of the corpus has. Its passages are then told apart by how far into
them the anchor lies. Each half of these distances shares more bytes around the anchor,
and only passages that agree in those can be equal. Equal parts are settled as in step
1, and parts are halved again until each group fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.packs import Packing, partitions, runs
from lumbung.llm.tokens import mix, text_pieces
from lumbung.operators.joins import find_hot_keys, lookup_join
from lumbung.session import materialize

LENGTH, ANCHOR = 100, 32
WIDE_ANCHOR = 2_000
SLICE = 1 << 18
PLACES = Packing({"doc": "i8"}, {"anchor": "u8", "stretch": "u8", "start": "i4", "length": "u1"})
_BYTES = np.random.default_rng(20240502).integers(1, 1 << 63, 256, dtype=np.uint64)


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every 32-byte and every 64-byte string, each from those of its two halves."""
    h, width, grams = _BYTES[data], 1, None
    while width < 64:
        if width == ANCHOR:
            grams = h
        h = h[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + h[width:]
        h ^= h >> np.uint64(29)
        width *= 2
    return grams, h


def _anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, stretch hash, start and length of the stretch for one text; empty below ``LENGTH`` bytes.

    Windows are taken in slices, so a very long text needs no more memory than a
    short one; a stretch cut by a slice edge is two stretches.
    """
    parts = []
    for a in range(0, len(data) - LENGTH + 1, SLICE):
        piece = data[a : a + SLICE + LENGTH - 1]
        grams, h = _grams(piece)
        # Lowest hash in each passage, the leftmost on ties: the place fills the low bits.
        low = (grams & ~np.uint64(0xFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        need = LENGTH - ANCHOR + 1
        width = 1
        while width * 2 <= need:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if need > width:
            low = np.minimum(low[: len(low) - (need - width)], low[need - width :])
        at = (low & np.uint64(0xFFFFF)).astype(np.int64)
        cuts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1], [True])))
        start, end = cuts[:-1], cuts[1:] - 1 + LENGTH
        place = at[start]
        inner = (start + end - 64) // 2
        stretch = mix(mix(mix(h[start]) + h[inner]) + h[end - 64] + ((place - start) * 256 + end - start).astype(np.uint64))
        parts.append((grams[place], stretch, start + a, end - start))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2


def _settle(got: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Places by anchor and stretch, earliest first, and which are the first of their stretch."""
    order = np.lexsort((got["start"], got["doc"], got["stretch"], got["anchor"]))
    got = {name: x[order] for name, x in got.items()}
    once = runs(got["anchor"], got["stretch"], got["doc"], got["start"])[:-1]  # a repeated row is no repeat of itself
    got = {name: x[once] for name, x in got.items()}
    first = np.zeros(len(once), bool)
    first[runs(got["anchor"], got["stretch"])[:-1]] = True
    return got, first


def _scatter(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found, owner = [_anchors(np.zeros(0, np.uint8))], [np.zeros(0, np.int64)]
            for a, _, data, offsets in text_pieces(batch.column("text")):
                for k in range(len(offsets) - 1):
                    found.append(_anchors(data[offsets[k] : offsets[k + 1]]))
                    owner.append(np.full(len(found[-1][0]), a + k))
            values = dict(zip(("anchor", "stretch", "start", "length"), map(np.concatenate, zip(*found, strict=True)), strict=True))
            got, first = _settle(values | {"doc": docs[np.concatenate(owner)], "owner": np.concatenate(owner)})
            # Repeats within the batch are settled here: they go anywhere, marked by anchor 0, and only first places meet.
            got["anchor"] = np.where(first, got["anchor"] | np.uint64(1), np.uint64(0))
            bucket = np.where(first, (got["anchor"] >> np.uint64(20)) % np.uint64(buckets), mix(got["owner"].astype(np.uint64)) % np.uint64(buckets))
            yield from PLACES.pack(bucket.astype(np.int32), got["owner"], {"doc": docs}, got)

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated places (anchor null), and first places whose anchor has several stretches, with their number."""
    got = PLACES.unpack(batches)
    done = got["anchor"] == 0
    settled = {name: x[done] for name, x in got.items()}
    got, first = _settle({name: x[~done] for name, x in got.items()})
    cuts = runs(got["anchor"])
    kinds = np.repeat(np.add.reduceat(first.astype(np.int64), cuts[:-1]) if len(first) else first, np.diff(cuts))
    for rows, anchor in ((settled, None), ({n: x[~first] for n, x in got.items()}, None), ({n: x[first & (kinds > 1)] for n, x in got.items()}, kinds[first & (kinds > 1)])):
        n = len(rows["doc"])
        marks = [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())] if anchor is None else [pa.array(rows["anchor"].view(np.int64)), pa.array(anchor.astype(np.int64))]
        yield pa.RecordBatch.from_arrays([pa.array(rows["doc"]), pa.array(rows["start"]), pa.array(rows["start"] + rows["length"]), *marks], ["doc_id", "start", "end", "anchor", "kinds"])


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes: they are shuffled twice, at about half the size of Spark's own compression."""
    codec = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        data = [codec.compress((text.as_py() or "").encode()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary())], ["doc_id", "data"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every stretch."""
    for batch in batches:
        for k in range(batch.num_rows):
            data = zstandard.decompress(batch.column("data")[k].as_py())
            places = [p for p in batch.column("places")[k].as_py() if p["end"] <= len(data)]
            columns = [[batch.column("doc_id")[k].as_py()] * len(places), *([p[name] for p in places] for name in ("start", "anchor", "kinds")), [data[p["start"] : p["end"]] for p in places]]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "start", "anchor", "kinds", "bytes"])


def common_prefix_intervals(shared: list[int], left: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of the maximal repeats in a suffix array, by a scan with a stack.

    ``shared[i]`` is the common prefix of suffixes i and i + 1, ``left[i]`` the
    byte before suffix i (negative values are all different). An interval is
    given if its members share ``least`` or more and differ on the left.
    """
    def both(a: int, b: int) -> int:
        return a if a == b else -1

    stack: list[list[int]] = []  # length, first suffix, the byte on the left or -1 once it differs
    for i, length in enumerate([*shared, 0], 1):
        begin, byte = i - 1, left[i - 1]
        while stack and length < stack[-1][0]:
            top, begin, byte = stack.pop()
            if byte < 0:
                yield top, begin, i - 1
            if stack:
                stack[-1][2] = both(stack[-1][2], byte)
        if length < least:
            continue
        if not stack or length > stack[-1][0]:
            stack.append([length, begin, byte])
        stack[-1][2] = both(stack[-1][2], left[i])


def _common(x: bytes, y: bytes, least: int) -> int:
    """Length of the common prefix, or 0 if it is below ``least``."""
    if x[:least] != y[:least]:
        return 0
    low, high = least, min(len(x), len(y))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if x[low:middle] == y[low:middle] else (low, middle - 1)
    return low


def maximal_repeats(stretches: list[bytes], least: int = LENGTH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(length, [(stretch, offset), ...]) for every maximal repeat of ``least`` bytes or more, with all occurrences.

    The suffix array covers every suffix long enough. A suffix at the start of a
    stretch has nothing on its left, which counts as different from all others.
    """
    sizes = np.array([max(0, len(s) - least + 1) for s in stretches], np.int64)
    if not sizes.sum():
        return
    whole = np.frombuffer(b"".join(stretches) + bytes(least), np.uint8)
    begins = np.cumsum([0, *map(len, stretches)])
    owner = np.repeat(np.arange(len(stretches)), sizes)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = begins[owner] + offset
    # Only suffixes whose first ``least`` bytes hash alike can repeat; the others need no place in the array.
    grams = _grams(whole)[0]
    heads = np.zeros(len(at), np.uint64)
    for k in [*range(0, least - ANCHOR, ANCHOR), least - ANCHOR]:
        heads = mix(heads + grams[at + k])
    _, group, times = np.unique(heads, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[group] > 1)
    suffix = {int(k): stretches[owner[k]][offset[k] :] for k in twice}
    order = sorted(suffix, key=suffix.__getitem__)
    shared = [_common(suffix[a], suffix[b], least) for a, b in zip(order, order[1:], strict=False)]
    left = [int(whole[at[k] - 1]) if offset[k] else -1 for k in order]
    for length, first, last in common_prefix_intervals(shared, left, least) if order else ():
        yield length, [(int(owner[k]), int(offset[k])) for k in order[first : last + 1]]


def _array_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places that repeat an earlier one, from the suffix arrays of all anchors of a task."""
    got = list(batches)
    if not got:
        return
    rows = pa.Table.from_batches(got).sort_by("anchor")
    docs, starts, anchors = (rows.column(c).to_numpy() for c in ("doc_id", "start", "anchor"))
    texts, cuts = rows.column("bytes").to_pylist(), runs(anchors)
    longest: dict[tuple[int, int], int] = {}
    a = 0
    while a < len(cuts) - 1:
        b = a + 1  # several small anchors share an array
        while b < len(cuts) - 1 and cuts[b + 1] - cuts[a] <= WIDE_ANCHOR:
            b += 1
        base = int(cuts[a])
        for length, places in maximal_repeats(texts[base : cuts[b]]):
            where = [(int(docs[base + s]), int(starts[base + s]) + k) for s, k in places]
            earliest = min(where)
            for place in where:
                if place != earliest:
                    longest[place] = max(longest.get(place, 0), length)
        a = b
    # Repeats lie in one another; what is removed is their union.
    out: list[list[int]] = []
    for (doc, start), length in sorted(longest.items()):
        if out and out[-1][0] == doc and start <= out[-1][2]:
            out[-1][2] = max(out[-1][2], start + length)
        else:
            out.append([doc, start, start + length])
    columns = list(zip(*out, strict=True)) if out else [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc_id", "start", "end"])


def _halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part cut in two by how far into its passages the anchor lies (``low`` up to, not including, ``high``).

    All passages of a half hold the same number of bytes before and behind the anchor at least;
    these bytes make the new group. ``part`` is a digest of the half itself.
    """
    for batch in batches:
        rows = []
        for doc, start, data, low, high in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "bytes", "low", "high")), strict=True):
            grams = _grams(np.frombuffer(data[:LENGTH], np.uint8))[0]
            anchor = int(np.argmin(grams & ~np.uint64(0xFFFFF)))
            middle = (low + high) // 2
            for a, b in ((low, middle), (middle, high)):
                first, last = max(0, anchor - b + 1), min(len(data) - LENGTH, anchor - a)
                if first <= last:
                    half, span = data[first : last + LENGTH], bytes((a, b))
                    shared = data[anchor - a : anchor - b + 1 + LENGTH]
                    group = int.from_bytes(hashlib.blake2b(shared + span, digest_size=8).digest(), "big", signed=True)
                    rows.append((doc, start + first, group, half, a, b, hashlib.blake2b(half + span, digest_size=16).digest()))
        columns = list(zip(*rows, strict=True)) or [()] * 7
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "start", "anchor", "bytes", "low", "high", "part"])


def _split_wide(wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Halves of the parts of wide groups: those that repeat an earlier one, and one of each other with the new size of its group."""
    halves = materialize(wide.mapInArrow(_halve, "doc_id long, start int, anchor long, bytes binary, low int, high int, part binary"))
    place = F.struct("doc_id", "start")
    firsts = halves.groupBy(F.col("part").alias("_part")).agg(F.min(place).alias("first"))
    # A part that a large share of the corpus holds is looked up in several tasks; so is a large group.
    placed = lookup_join(halves, "part", firsts, "_part", "inner", find_hot_keys(halves, "part"))
    repeated = placed.where(place > F.col("first")).select("doc_id", "start", (F.col("start") + F.octet_length("bytes")).alias("end"))
    kept = materialize(placed.where(place == F.col("first")).dropDuplicates(["part"]).drop("part", "first"))
    sizes = kept.groupBy(F.col("anchor").alias("_anchor")).agg(F.count("*").alias("kinds"))
    return repeated, materialize(lookup_join(kept, "anchor", sizes, "_anchor", "inner", find_hot_keys(kept, "anchor")).where("kinds > 1"))


def repeated_spans(docs: DataFrame, squeezed: DataFrame, widest: int = WIDE_ANCHOR) -> DataFrame:
    """(doc_id, start, end): byte ranges of ``docs`` (doc_id, text) that occur earlier; ranges may overlap.

    Earlier means a smaller doc_id, or the same document and a smaller start.
    ``squeezed`` has the same texts compressed (doc_id, data). Groups of more than
    ``widest`` different stretches are split before they go into a suffix array.
    """
    parts = partitions(docs)
    texts = docs.where("doc_id is not null and octet_length(text) >= 100").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    met = texts.mapInArrow(_scatter(4 * parts), PLACES.schema).repartition(parts, "bucket").mapInArrow(_meet, "doc_id long, start int, end int, anchor long, kinds long")
    met = materialize(met)
    places = met.where("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "anchor", "kinds")).alias("places"))
    stretches = materialize(squeezed.join(places, "doc_id").mapInArrow(_cut, "doc_id long, start int, anchor long, kinds long, bytes binary"))
    columns = ["doc_id", "start", "anchor", "bytes"]
    small, found = stretches.where(F.col("kinds") <= widest).select(columns), met.where("anchor is null").select("doc_id", "start", "end")
    wide = stretches.where(F.col("kinds") > widest).select("*", F.lit(0).alias("low"), F.lit(LENGTH - ANCHOR + 1).alias("high"))
    while not wide.isEmpty():
        repeated, groups = _split_wide(wide)
        found, small = found.unionAll(repeated), small.unionAll(groups.where(F.col("kinds") <= widest).select(columns))
        wide = groups.where(F.col("kinds") > widest)
    return found.unionAll(small.repartition(parts, "anchor").mapInArrow(_array_scan, "doc_id long, start int, end int"))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("data"), batch.column("spans"), strict=True):
            data = zstandard.decompress(text.as_py())
            kept, removed, runs_, at = [], 0, 0, 0
            ends = -1
            for start, end in sorted((s["start"], min(s["end"], len(data))) for s in spans.as_py() or ()):
                if end <= max(at, start):
                    continue
                if start > ends:
                    runs_ += 1
                kept.append(data[at : max(at, start)])
                removed += end - max(at, start)
                at = ends = end
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), removed, runs_, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def strip_repeats(docs: DataFrame, widest: int = WIDE_ANCHOR) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes of any 100-byte passage that occurs earlier.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and kept, the bytes that stay; a cut can fall inside a UTF-8
    character. A null text is empty. Rows without a doc_id stay whole and are no
    earlier occurrence for others. Rows that share a doc_id are one document in
    this order; what is removed from one is removed from each. ``widest`` bounds the
    stretches that are compared in one suffix array, not the result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    squeezed = texts.mapInArrow(_squeeze, "doc_id long, data binary")
    spans = repeated_spans(texts, squeezed, widest).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return squeezed.join(spans, "doc_id", "left").mapInArrow(_strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
