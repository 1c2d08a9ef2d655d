"""Score texts with a log-bilinear language model trained by noise contrast.

Each word with a vector of its own has one as context and one as target; the
score of a word after another is their product, and one matrix product per block
of contexts normalises it over all targets. The number of these words grows with
the square root of the corpus, so normalising costs the same per token at every
size. Other words share classes by their last two bytes and have their smoothed
relative frequency there, so the chances of all words add up to one.

Training tells counted word pairs from pairs with a noise word (noise-contrastive
estimation), in two steps. A core of the most frequent words and the shared
classes is trained together. Every further word is then fitted to its own counts
with the core; these fits don't depend on each other and run as Spark tasks.

All counts cover the whole training part of the corpus and are made by Spark.
The driver sees the pairs of the core, whose size is fixed, and the frequent
words with their vectors: about 650 bytes times the square root of the number of
tokens. Rare words, most of any vocabulary, never leave the executors: they meet
their own counts in a shuffle by word.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.packs import Packing, partitions, runs
from lumbung.llm.tokens import mix, text_pieces, word_hashes, word_spans
from lumbung.session import materialize

END = np.uint64(0x0E0D)  # the token after the last word of a text
CORE_WORDS, SHARED_CLASSES = 1000, 256
CORE = CORE_WORDS + SHARED_CLASSES
KNOWN_WORDS = 200_000
BLOCK_WORDS = 1024
HELD_PAIRS = 4_000_000
TOKENS_PER_TASK = 4_000_000
NOISE = 10
SMOOTH = 0.1
LOWER = np.arange(256)
LOWER[65:91] += 32
RARE = Packing({"text": "i8", "copies": "i4"}, {"word": "u8", "times": "i4"})
SUMS = Packing({}, {"text": "i8", "known": "i4", "rare": "f8"})
PAIRS = "block int, cells binary, times binary"


def held_out(doc_id: int | None) -> bool:
    """One text in ten, by a checksum of its id, is kept from training."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 10 == 0


@dataclass
class Batch:
    """Tokens of one Arrow batch: word hash, shared class by ending, and the first token of each text."""

    word: np.ndarray
    shared: np.ndarray
    first: np.ndarray
    learns: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def read_tokens(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Batch]]:
    """Pieces of a batch with their tokens; every text ends in the token ``END``."""
    learns = np.array([not held_out(x) for x in batch.column("doc_id").to_pylist()], bool)
    for a, b, data, offsets in text_pieces(batch.column("text")):
        word, first = word_hashes(data, offsets)
        start, end = word_spans(data, offsets)
        last, before = LOWER[data[end - 1]], np.where(end - start > 1, LOWER[data[end - 2]], 0)
        shared = ((last * 31 + before * 17) % SHARED_CLASSES).astype(np.int16)
        yield batch.slice(a, b - a), Batch(np.insert(word, first[1:], END), np.insert(shared, first[1:], 0), first + np.arange(len(first)), learns[a:b])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, shared = [np.zeros(0, np.uint64)], [np.zeros(0, np.int16)]
        for _, t in read_tokens(batch):
            keep = t.learns[t.text]
            words.append(t.word[keep])
            shared.append(t.shared[keep])
        word, at, times = np.unique(np.concatenate(words), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.concatenate(shared)[at]), pa.array(times)], ["word", "shared", "times"])


def own_words(tokens: int) -> int:
    """How many words have vectors of their own in a corpus of so many tokens."""
    return max(CORE_WORDS, 2 * math.isqrt(tokens))


@dataclass
class Vocabulary:
    """Frequent words (sorted hashes) with their counts and units.

    A unit is what has a vector: the ``own`` most frequent words in order, then
    the shared classes, which hold all other words by their ending.
    """

    words: np.ndarray
    times: np.ndarray
    units: np.ndarray
    own: int
    total: int
    distinct: int
    unit_total: np.ndarray
    unit_distinct: np.ndarray
    core: np.ndarray

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each word, and whether it is one of the frequent words."""
        if not len(self.words):
            return np.zeros(len(word), np.int64), np.zeros(len(word), bool)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        return at, self.words[at] == word

    def unit_of(self, word: np.ndarray, shared: np.ndarray) -> np.ndarray:
        at, known = self.find(word)
        return np.where(known, self.units[at], self.own + shared) if len(self.words) else self.own + shared.astype(np.int64)

    def steps(self, t: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Unit before each token and of the token; the token before a text is the end of another."""
        now = self.unit_of(t.word, t.shared)
        return np.concatenate((self.unit_of(np.array([END]), np.zeros(1, np.int16)), now[:-1])), now


def _vocabulary(counts: DataFrame) -> Vocabulary:
    whole = counts.groupBy("shared").agg(F.sum("times").alias("times"), F.count("*").alias("words")).toArrow()
    total, distinct = sum(whole.column("times").to_pylist()), sum(whole.column("words").to_pylist())
    limit = max(KNOWN_WORDS, own_words(total))
    # At most 10 * limit words can have such a share, however large the vocabulary.
    frequent = counts.where(F.col("times") * (10 * limit) >= total)
    top = frequent.orderBy(F.desc("times"), "word").limit(limit).toArrow()
    word, times, shared = (top.column(c).to_numpy() for c in ("word", "times", "shared"))
    own, shared = min(own_words(total), len(word)), shared.astype(np.int64)
    units = np.where(np.arange(len(word)) < own, np.arange(len(word)), own + shared)
    unit_total, unit_distinct = np.zeros(own + SHARED_CLASSES, np.int64), np.zeros(own + SHARED_CLASSES, np.int64)
    at = own + whole.column("shared").to_numpy().astype(np.int64)
    unit_total[at], unit_distinct[at] = whole.column("times").to_numpy(), whole.column("words").to_numpy()
    np.subtract.at(unit_total, own + shared[:own], times[:own])
    np.subtract.at(unit_distinct, own + shared[:own], 1)
    unit_total[:own], unit_distinct[:own] = times[:own], 1
    core = np.concatenate((np.where(np.arange(own) < CORE_WORDS, np.arange(own), CORE_WORDS + shared[:own]), CORE_WORDS + np.arange(SHARED_CLASSES)))
    order = np.argsort(word.view(np.uint64))
    return Vocabulary(word.view(np.uint64)[order], times[order], units[order], own, total, distinct, unit_total, unit_distinct, core)


@dataclass
class Blocks:
    """Tables of pair counts, a row for each unit and role (0: target, 1: context), a column for each core unit.

    The rows are dealt over blocks in turn, so that every block has its part of the frequent words.
    """

    units: int

    @property
    def count(self) -> int:
        return -(-2 * self.units // BLOCK_WORDS)

    def cell(self, role: int, unit: np.ndarray, core: np.ndarray) -> np.ndarray:
        row = role * self.units + unit
        return (row % self.count * BLOCK_WORDS + row // self.count) * CORE + core

    def rows(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Role and unit of each row of a block."""
        row = np.arange(BLOCK_WORDS) * self.count + block
        return row // self.units, row % self.units


def _merge(cells: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    cell, at = np.unique(np.concatenate(cells), return_inverse=True)
    return cell, np.bincount(at, weights=np.concatenate(times), minlength=len(cell)).astype(np.int64)


def _pack_pairs(cell: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """One row for each block with the places and counts of its pairs; ``cell`` is sorted."""
    block = cell // (BLOCK_WORDS * CORE)
    cuts = runs(block)
    inside = (cell % (BLOCK_WORDS * CORE)).astype("i4")
    parts = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
    arrays = [pa.array(block[cuts[:-1]], pa.int32()), *(pa.array([x[a:b].tobytes() for a, b in parts], pa.binary()) for x in (inside, times))]
    return pa.RecordBatch.from_arrays(arrays, ["block", "cells", "times"])


def _count_pairs(known: Vocabulary, blocks: Blocks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, times, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for _, t in read_tokens(batch):
                before, now = (x[t.learns[t.text]] for x in known.steps(t))
                further = (now >= CORE_WORDS) & (now < known.own)
                pairs = np.concatenate((blocks.cell(1, before, known.core[now]), blocks.cell(0, now[further], known.core[before[further]])))
                cell, count = np.unique(pairs, return_counts=True)
                cells.append(cell)
                times.append(count)
                held += len(cell)
                if held > HELD_PAIRS:
                    cell, count = _merge(cells, times)
                    if len(cell) > HELD_PAIRS // 2:
                        yield _pack_pairs(cell, count)
                        cell, count = cell[:0], count[:0]
                    cells, times, held = [cell], [count], len(cell)
        yield _pack_pairs(*_merge(cells, times))

    return run


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block from all of its parts, which arrive in order of their block."""
    current, table = None, np.zeros(BLOCK_WORDS * CORE, np.int64)
    for batch in batches:
        for block, cells, times in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            if current is not None and block != current:
                at = np.flatnonzero(table)
                yield _pack_pairs(current * len(table) + at, table[at])
                table[:] = 0
            current = block
            table[np.frombuffer(cells, "i4")] += np.frombuffer(times, "i8")
    if current is not None:
        at = np.flatnonzero(table)
        yield _pack_pairs(current * len(table) + at, table[at])


def _tables(batches: Iterator[pa.RecordBatch], blocks: Blocks, role: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Units of one role with their counts (a row each), block by block."""
    for batch in batches:
        for block, cells, times in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            table = np.zeros(BLOCK_WORDS * CORE, np.float32)
            table[np.frombuffer(cells, "i4")] = np.frombuffer(times, "i8")
            roles, units = blocks.rows(block)
            yield units[roles == role], table.reshape(BLOCK_WORDS, CORE)[roles == role]


def _core_pairs(known: Vocabulary, blocks: Blocks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((CORE, CORE), np.float64)
        for units, table in _tables(batches, blocks, 1):
            np.add.at(pairs, known.core[units], table)
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(pairs.ravel()[at].astype(np.int64))], ["pair", "times"])

    return run


class Descent:
    """Adam with a falling rate over a list of arrays, changed in place."""

    def __init__(self, values: list[np.ndarray], steps: int, rate: float) -> None:
        self.values, self.steps, self.rate, self.step = values, steps, rate, 0
        self.mean, self.square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def move(self, slopes: list[np.ndarray]) -> None:
        self.step += 1
        for value, mean, square, slope in zip(self.values, self.mean, self.square, slopes, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            rate = self.rate * (1 - self.step / (self.steps + 1))
            value -= rate * (mean / (1 - 0.9**self.step)) / (np.sqrt(square / (1 - 0.99**self.step)) + 1e-9)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def train_core(pairs: np.ndarray, width: int = 40, steps: int = 150, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Context and target vectors from counted pairs (row: context); a target's last number is its bias.

    Noise-contrastive estimation over the whole count table: a pair seen in the
    corpus is to be told from ``NOISE`` pairs whose second part is drawn by
    frequency. The expected noise counts are used instead of a drawn sample.
    """
    size = len(pairs)
    frequency = (pairs.sum(0) + SMOOTH) / (pairs.sum() + SMOOTH * size)
    share = (pairs / max(1, pairs.sum())).astype(np.float32)
    against = (NOISE * share.sum(1, keepdims=True) * frequency).astype(np.float32)
    draw = np.random.default_rng(3)
    context, target = (draw.normal(0, 0.1, (size, width)).astype(np.float32) for _ in range(2))
    bias = np.log(frequency).astype(np.float32)
    offset = np.log(NOISE * frequency).astype(np.float32)
    descent = Descent([context, target, bias], steps, rate)
    for _ in range(steps):
        chance = _chance(context @ target.T + bias - offset)
        slope = against * chance - share * (1 - chance)
        descent.move([slope @ target, slope.T @ context, slope.sum(0)])
    return np.column_stack((context, np.ones(size, np.float32))), np.column_stack((target, bias))


def fit_vectors(counts: np.ndarray, against: np.ndarray, offset: np.ndarray, fixed: np.ndarray, start: np.ndarray, steps: int = 40, rate: float = 0.1) -> np.ndarray:
    """A vector for each row of ``counts``, whose columns have the vectors ``fixed``; few counts leave it near ``start``."""
    vectors = start.copy()
    descent = Descent([vectors], steps, rate)
    for _ in range(steps):
        chance = _chance(vectors @ fixed.T - offset)
        descent.move([(against * chance - counts * (1 - chance)) @ fixed + 2 * (vectors - start)])
    return vectors


def _norms(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Log of the summed scores of all targets after each context."""
    found = [np.zeros(0, np.float32)]
    for at in range(0, len(contexts), 128):
        score = contexts[at : at + 128] @ targets.T
        most = score.max(1)
        found.append(most + np.log(np.exp(score - most[:, None]).sum(1)))
    return np.concatenate(found)


def _vector_rows(units: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(units, pa.int64()), pa.array([v.tobytes() for v in vectors.astype("f4")], pa.binary())], ["unit", "vector"])


@dataclass
class Model:
    """Vectors of all units as context and as target, and the norm of each context."""

    known: Vocabulary
    contexts: np.ndarray
    targets: np.ndarray
    norms: np.ndarray

    def chance(self, before: np.ndarray, now: np.ndarray) -> np.ndarray:
        """log10 chance of each unit ``now`` after the unit ``before``."""
        return (np.einsum("ij,ij->i", self.contexts[before], self.targets[now]) - self.norms[before]) / np.log(10)


def scoring_tasks(parts: int, tokens: int) -> int:
    """Over how many tasks rare words are dealt: a task holds its words in memory, so their number follows the corpus."""
    return max(parts, -(-tokens // TOKENS_PER_TASK))


def train_model(docs: DataFrame) -> Model:
    """Count the training part of ``docs`` (doc_id, text) and train vectors for its frequent words."""
    counted = docs.mapInArrow(_count_words, "word long, shared short, times long")
    known = _vocabulary(materialize(counted.groupBy("word", "shared").agg(F.sum("times").alias("times"))))
    blocks = Blocks(len(known.core))
    packed = docs.mapInArrow(_count_pairs(known, blocks), PAIRS).repartition(blocks.count, "block").sortWithinPartitions("block")
    tables = materialize(packed.mapInArrow(_add_blocks, PAIRS))
    core = tables.mapInArrow(_core_pairs(known, blocks), "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")).toArrow()
    pairs = np.zeros(CORE * CORE)
    pairs[core.column("pair").to_numpy()] = core.column("times").to_numpy()
    pairs = pairs.reshape(CORE, CORE)
    context, target = train_core(pairs)
    frequency = (pairs.sum(0) + SMOOTH) / (pairs.sum() + SMOOTH * CORE)

    # A word starts as its shared class does, with its own part of the class's frequency.
    part = (known.unit_total + SMOOTH) / (pairs.sum(0)[known.core] + SMOOTH)
    contexts, targets = context[known.core], target[known.core]
    targets[:, -1] += np.where(known.core < CORE_WORDS, 0, np.log(part))

    def further(units: np.ndarray) -> np.ndarray:
        return (units >= CORE_WORDS) & (units < known.own)

    def fit_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, counts in _tables(batches, blocks, 0):
            units, counts = units[further(units)], counts[further(units)]
            noise = NOISE * known.unit_total[units][:, None] / max(1, known.total)
            against = (noise * pairs.sum(1)).astype(np.float32)
            yield _vector_rows(units, fit_vectors(counts, against, np.log(noise + 1e-30).astype(np.float32), context, targets[units]))

    def fit_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, counts in _tables(batches, blocks, 1):
            units, counts = units[further(units)], counts[further(units)]
            against = (NOISE * counts.sum(1, keepdims=True) * frequency).astype(np.float32)
            vectors = fit_vectors(counts, against, np.log(NOISE * frequency).astype(np.float32), target, contexts[units])
            yield _vector_rows(units, np.column_stack((vectors, _norms(vectors, fitted))))

    def collect(fit: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], width: int) -> tuple[np.ndarray, np.ndarray]:
        rows = tables.mapInArrow(fit, "unit long, vector binary").toArrow()
        return rows.column("unit").to_numpy(), np.frombuffer(b"".join(rows.column("vector").to_pylist()), "f4").reshape(-1, width)

    units, vectors = collect(fit_targets, targets.shape[1])
    fitted = targets.astype(np.float32)
    fitted[units] = vectors
    units, vectors = collect(fit_contexts, contexts.shape[1] + 1)
    norms = np.zeros(len(contexts), np.float32)
    contexts[units], norms[units] = vectors[:, :-1], vectors[:, -1]
    rest = np.setdiff1d(np.arange(len(contexts)), units)
    norms[rest] = _norms(contexts[rest], fitted)
    return Model(known, contexts, fitted, norms)


def _digests(t: Batch) -> np.ndarray:
    """One number for each text that follows from its words in order."""
    place = np.arange(len(t.word)) - np.repeat(t.first[:-1], np.diff(t.first))
    return np.add.reduceat(mix(t.word + mix(place.astype(np.uint64))), t.first[:-1]).view(np.int64) if len(t.word) else np.zeros(0, np.int64)


def _score_frequent(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    known = model.known
    spread = np.log10(known.unit_total + SMOOTH * (known.unit_distinct + 1))
    base = np.log10(known.total + SMOOTH * (known.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, t in read_tokens(batch):
                at, found = known.find(t.word)
                before, now = known.steps(t)
                times = np.log10(np.where(found, known.times[at] if len(known.times) else 0, 0) + SMOOTH)
                inside = now >= known.own
                score = model.chance(before, now) + np.where(inside, np.where(found, times, 0) - spread[now], 0)
                sums = [np.add.reduceat(x, t.first[:-1]) for x in (found.astype(np.int64), np.where(found, times, 0) - base, score.astype(np.float64))]
                columns = [rows.column("doc_id"), pa.array(~t.learns), pa.array(np.diff(t.first)), pa.array(_digests(t)), *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "text", "known", "base", "model"])

    return run


def _scatter_rare(known: Vocabulary, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, copies, owner, words = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for _, t in read_tokens(batch):
                rare = ~known.find(t.word)[1]
                owner.append(t.text[rare] + sum(map(len, texts)))
                words.append(t.word[rare])
                texts.append(_digests(t))
                copies.append(t.learns.astype(np.int64))
            # Equal texts of a batch are sent once, with how many of them are learned from.
            text, first, same = np.unique(np.concatenate(texts), return_index=True, return_inverse=True)
            learned = np.bincount(same, weights=np.concatenate(copies), minlength=len(text)).astype(np.int64)
            of, word = np.concatenate(owner), np.concatenate(words)
            keep = first[same[of]] == of
            of, word = same[of[keep]], word[keep]
            order = np.lexsort((word, of))
            of, word = of[order], word[order]
            cuts = runs(of, word)
            of, word = of[cuts[:-1]], word[cuts[:-1]]
            values = {"word": word, "times": np.diff(cuts)}
            yield from RARE.pack((word % np.uint64(buckets)).astype(np.int32), of, {"text": text, "copies": learned}, values)

    return run


def _score_rare(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What the rare words of this task add to each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = RARE.unpack(batches)
        order = np.lexsort((got["text"], got["word"]))
        got = {name: x[order] for name, x in got.items()}
        cuts = runs(got["word"])
        seen = np.add.reduceat(got["times"].astype(np.int64) * got["copies"], cuts[:-1]) if len(order) else np.zeros(0, np.int64)
        count = np.repeat(seen, np.diff(cuts))
        one = runs(got["word"], got["text"])[:-1]
        text, at = np.unique(got["text"][one], return_inverse=True)
        times, count = got["times"][one], count[one]
        known, rare = (np.bincount(at, weights=times * x, minlength=len(text)) for x in (count > 0, np.log10(count + SMOOTH)))
        bucket = (text.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
        yield from SUMS.pack(bucket, np.zeros(len(text), np.int64), {}, {"text": text, "known": known, "rare": rare})

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    got = SUMS.unpack(batches)
    text, at = np.unique(got["text"], return_inverse=True)
    known, rare = (np.bincount(at, weights=got[name], minlength=len(text)) for name in ("known", "rare"))
    yield pa.RecordBatch.from_arrays([pa.array(text), pa.array(known.astype(np.int64)), pa.array(rare)], ["text", "rare_known", "rare"])


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text) under the model and under word frequencies.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score and score. A null text is empty: its
    only token is the end. Rows without a doc_id are scored, not learned from.
    With no training text every count is zero. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    model = train_model(docs)
    known = model.known
    tasks = scoring_tasks(partitions(docs), known.total)

    schema = "doc_id long, held_out boolean, n_tokens long, text long, known long, base double, model double"
    frequent = docs.mapInArrow(_score_frequent(model), schema)
    packed = docs.mapInArrow(_scatter_rare(known, 4 * tasks), RARE.schema).repartition(tasks, "bucket")
    sums = packed.mapInArrow(_score_rare(4 * tasks), SUMS.schema).repartition(tasks, "bucket")
    rare = sums.mapInArrow(_add_up, "text long, rare_known long, rare double")
    extra = F.coalesce("rare", F.lit(0.0))
    return frequent.join(rare, "text", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"), (F.col("base") + extra).alias("base_score"), (F.col("model") + extra).alias("score"),
    )
