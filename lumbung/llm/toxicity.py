"""Grade the toxicity of texts with cumulative-link ordinal regression.

``P(grade > k) = sigmoid(w . x - theta_k)``: one weight per word, shared by all
grades, and ordered thresholds theta. x says which words a text holds, so the
score does not depend on how often a word comes up. The expected severity is the
sum of these chances over k.

The model is fitted in numpy on at most ``sample`` labelled texts; the sample is
the rows with the smallest hash of doc_id, so it is the same on every run. The
words the model knows all come from the sample, which bounds what is sent to the
tasks that score the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from lumbung.llm.tokens import shingle_sets, text_pieces

SAMPLE = 10_000
LEAST_TEXTS = 5
SURPRISE = 4.0  # standard deviations


@dataclass
class SeverityModel:
    """Sorted word hashes with their weights, and one threshold for each grade above 0."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text (row) and each threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -60, 60)))

    def score(self, sets: list[np.ndarray]) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(sets))
        at = np.concatenate([np.zeros(0, np.uint64), *sets])
        found = np.minimum(np.searchsorted(self.words, at), len(self.words) - 1)
        weight = np.where(self.words[found] == at, self.weights[found], 0.0)
        total = np.concatenate(([0.0], np.cumsum(weight)))
        ends = np.cumsum([0, *map(len, sets)])
        return total[ends[1:]] - total[ends[:-1]]


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for *_, data, offsets in text_pieces(batch.column("text")) for s in shingle_sets(data, offsets, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), batch.column("toxic").cast(pa.int32())], ["words", "toxic"])


def grades_from_flags(sets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 2 from a yes/no label.

    Texts that are not toxic are grade 0. A word marks toxicity when nine in ten
    of the texts that hold it (``LEAST_TEXTS`` at least) are labelled toxic. A
    toxic text with more such words than the median toxic text is grade 2, any
    other grade 1.
    """
    if not len(sets) or not toxic.any():
        return np.zeros(len(sets), np.int64)
    words, at = np.unique(np.concatenate(sets), return_inverse=True)
    flag = np.repeat(toxic, [len(s) for s in sets])
    texts, bad = np.bincount(at, minlength=len(words)), np.bincount(at, weights=flag, minlength=len(words))
    marks = (texts >= LEAST_TEXTS) & (bad >= 0.9 * texts)
    held = np.bincount(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), weights=marks[at], minlength=len(sets))
    return np.where(toxic > 0, 1 + (held > np.median(held[toxic > 0])), 0).astype(np.int64)


def fit_severity(sets: list[np.ndarray], grades: np.ndarray, steps: int = 300, shrink: float = 2e-4) -> SeverityModel:
    """Fit by proximal gradient with adaptive steps; ``shrink`` is the L1 penalty that clears weak words.

    Without both toxic and other texts there is nothing to learn, and every text
    gets severity 0.
    """
    top = int(grades.max()) if len(grades) else 0
    if top == 0 or grades.min() > 0:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 60.0))
    words, at, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only words whose share of toxic texts is no accident get a weight.
    high, share = np.repeat(grades > 0, [len(s) for s in sets]), (grades > 0).mean()
    expected = texts * share
    surprise = (np.bincount(at, weights=high, minlength=len(words)) - expected) / np.sqrt(expected * (1 - share) + 1e-9)
    kept = (texts >= LEAST_TEXTS) & (np.abs(surprise) >= SURPRISE)
    place = np.cumsum(kept) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[kept[at]]
    column, words = place[at[kept[at]]], words[kept]
    above = (grades[:, None] > np.arange(top)[None, :]).astype(float)
    weigh = np.where(grades > 0, (grades == 0).mean() / (grades > 0).mean(), 1.0)  # both sides weigh alike
    weigh = weigh / weigh.mean()
    start = np.clip((above * weigh[:, None]).mean(0), 1e-4, 1 - 1e-4)
    thresholds = np.log((1 - start) / start)
    weights, speed, pace = np.zeros(len(words)), np.full(len(words), 1e-8), np.full(top, 1e-8)
    for _ in range(steps):
        score = np.bincount(row, weights=weights[column], minlength=len(sets))
        error = SeverityModel(words, weights, thresholds).chances(score) - above
        error *= weigh[:, None]
        slope = np.bincount(column, weights=error.sum(1)[row], minlength=len(words)) / len(sets)
        speed += slope**2
        rate = 0.5 / np.sqrt(speed)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * shrink, 0)
        lift = -error.mean(0)
        pace += lift**2
        thresholds = np.maximum.accumulate(thresholds - 0.5 / np.sqrt(pace) * lift)
    used = weights != 0
    return SeverityModel(words[used], weights[used], thresholds)


def _grade(model: SeverityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            severity, toxic = [], []
            for *_, data, offsets in text_pieces(batch.column("text")):
                sets = shingle_sets(data, offsets, 1)
                chance = model.chances(model.score(sets))
                known = np.array([len(s) > 0 for s in sets], bool)
                severity.append(np.where(known, chance.sum(1), 0.0))
                toxic.append(known & (chance[:, 0] >= 0.5))
            new = {"severity": np.concatenate(severity or [np.zeros(0)]), "toxic": np.concatenate(toxic or [np.zeros(0, bool)])}
            names = [n for n in batch.schema.names if n not in new]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *(pa.array(x) for x in new.values())], [*names, *new])

    return run


def train_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1); rows with a null in either are left out."""
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    texts = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
    rows = texts.mapInArrow(_word_sets, "words binary, toxic int").toArrow()
    sets = [np.frombuffer(x, np.uint64) for x in rows.column("words").to_pylist()]
    return fit_severity(sets, grades_from_flags(sets, (rows.column("toxic").to_numpy() > 0).astype(np.int64)))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not more likely toxic than not, with their own columns."""
    graded = grade_toxicity(docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "text", "doc_id"), labels)
    return graded.where(~F.col("toxic")).select("row.*")


def grade_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with the expected severity (0 to 2) and whether the text is more likely toxic than not.

    Null, empty and blank texts are severity 0 and not toxic. Columns of these
    two names in ``docs`` are replaced. Without usable labels nothing is toxic.
    """
    plain = docs.drop("severity", "toxic")
    schema = StructType([*plain.schema.fields, StructField("severity", DoubleType()), StructField("toxic", BooleanType())])
    return plain.mapInArrow(_grade(train_severity(docs, labels, sample)), schema)
