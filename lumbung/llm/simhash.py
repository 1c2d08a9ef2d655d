"""Near copies by SimHash: texts whose 64-bit fingerprints differ in at most two bits belong together.

Two bits touch at most two of a fingerprint's eight bytes, so linked fingerprints
share at least six bytes, each at its position. The inverted index counts on that:
its postings hold the fingerprints that agree in six given positions, the least
count that a link guarantees, so a pair below the count never meets. (A posting
of one byte would hold every 256th fingerprint of the corpus.) What is left of a
fingerprint in a posting are 16 bits, which bounds a posting to 65,536 entries and
lets each entry look up its possible partners directly instead of meeting all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.components import connected_components
from lumbung.llm.packs import runs
from lumbung.llm.tokens import text_pieces, word_spans
from lumbung.operators.joins import find_hot_keys, lookup_join
from lumbung.session import materialize

WIDTH = 3
SEED = 42
HASHED_AT_ONCE = 1 << 16
# The two positions that a posting leaves open; it is keyed by the other six bytes.
OPEN = list(combinations(range(8), 2))
# Every difference of one or two bits within the 16 open bits.
FLIPS = [1 << i for i in range(16)] + [1 << i | 1 << j for i, j in combinations(range(16), 2)]


def _spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words with one space between them: bytes, start and end of each word, first word of each text."""
    start, end = word_spans(data, offsets)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, start, 1)
    np.add.at(inside, end, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    plain = np.where((data >= 65) & (data <= 90), data + 32, data)
    plain[~inside] = 32
    at = (np.cumsum(kept) - 1)[start]
    return plain[kept].tobytes(), at, at + end - start, np.searchsorted(start, offsets)


def _majority(text: bytes, start: np.ndarray, end: np.ndarray) -> int:
    """The bits that are set in over half of the shingle hashes; shingles are given by their places in ``text``."""
    votes = np.zeros(64, np.int64)
    for k in range(0, len(start), HASHED_AT_ONCE):
        places = zip(start[k : k + HASHED_AT_ONCE].tolist(), end[k : k + HASHED_AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in places], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(start)).view(">i8")[0])


def text_fingerprints(texts: pa.Array, width: int = WIDTH) -> list[int]:
    """SimHash of each text over its word shingles, repeats included, as a signed 64-bit number.

    A text with fewer than ``width`` words has its whole word sequence as one
    shingle; a null text or one without words has the fingerprint zero.
    """
    found = []
    for _, _, data, offsets in text_pieces(texts):
        words, start, end, first = _spaced_words(data, offsets)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            last = min(b, a + width) - 1  # the last word of the first shingle
            found.append(_majority(words, start[a : b - last + a], end[last:b]) if b > a else 0)
    return found


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = pa.array(text_fingerprints(batch.column("text")), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "print"])


def _links(slot: np.ndarray, shared: np.ndarray, own: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    """Pairs within postings that differ in one or two bits, each once; rows of a posting are neighbours."""
    cuts = runs(slot, shared)
    sizes = np.diff(cuts)
    crowded = np.repeat(sizes > 1, sizes)
    posting = np.repeat(np.arange(len(sizes)), sizes)[crowded]
    slot, own, doc = slot[crowded], own[crowded].view(np.uint64), doc[crowded]
    low, high = (np.array(OPEN, np.uint64)[slot] * np.uint64(8)).T if len(slot) else np.zeros((2, 0), np.uint64)
    open_bits = ((own >> high) & np.uint64(255)) << np.uint64(8) | ((own >> low) & np.uint64(255))
    place = posting << 16 | open_bits.astype(np.int64)
    order = np.argsort(place)
    place, doc = place[order], doc[order]
    pairs = [np.zeros((2, 0), np.int64)]
    for flip in FLIPS if len(place) else []:
        partner = place ^ flip
        at = np.minimum(np.searchsorted(place, partner), len(place) - 1)
        hit = np.flatnonzero((place[at] == partner) & (place < partner))
        pairs.append(np.stack((doc[hit], doc[at[hit]])))
    a, b = np.concatenate(pairs, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _link_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of sorted postings; only the posting that a batch ends in is held back for the next one."""
    held = [np.zeros(0, kind) for kind in (np.int32, np.int64, np.int64, np.int64)]
    for batch in batches:
        rows = [np.concatenate((old, column.to_numpy(zero_copy_only=False))) for old, column in zip(held, batch.columns, strict=True)]
        whole = runs(*rows[:2])[-2] if len(rows[0]) else 0
        yield _links(*(column[:whole] for column in rows))
        held = [column[whole:] for column in rows]
    yield _links(*held)


def fingerprint_links(firsts: DataFrame) -> DataFrame:
    """Edges (a, b) between the doc_ids of ``firsts`` (print, doc_id; both unique) whose prints differ in one or two bits."""
    def six_bytes(low: int, high: int) -> int:
        kept = (1 << 64) - 1 ^ 255 << 8 * low ^ 255 << 8 * high
        return kept - (1 << 64) if kept >> 63 else kept

    postings = [F.struct(F.lit(k).alias("slot"), F.col("print").bitwiseAND(F.lit(six_bytes(*pair))).alias("shared")) for k, pair in enumerate(OPEN)]
    index = firsts.select(F.explode(F.array(*postings)).alias("_p"), "print", "doc_id").select("_p.slot", "_p.shared", "print", "doc_id")
    sorted_postings = index.repartition("slot", "shared").sortWithinPartitions("slot", "shared")
    return sorted_postings.mapInArrow(_link_postings, "a long, b long")


def simhash_components(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that links lead to, the document's own
    included. Only doc_id and text are read, so other columns may have any name.
    Texts without words share the fingerprint zero and are linked like any other.
    A row without doc_id links nothing; its component_id is that of documents with
    its fingerprint, else null. Repeated rows stay. An empty table stays empty.
    """
    prints = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_fingerprint_batches, "doc_id long, print long"))
    firsts = materialize(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id")))
    components = connected_components(fingerprint_links(firsts))
    smallest = firsts.join(components, F.col("doc_id") == F.col("node"), "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "doc_id").alias("component_id")
    )
    # A third of all texts may share one fingerprint, so its rows are spread over several tasks.
    placed = lookup_join(prints, "print", smallest, "_print", hot=find_hot_keys(prints, "print"))
    return placed.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
