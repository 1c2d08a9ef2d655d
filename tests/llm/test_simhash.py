"""SimHash groups against all pairs; the texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from lumbung.llm.simhash import fingerprint_links, simhash_components
from lumbung.session import ship_package

DOCS = "doc_id long, text string, fingerprint int, print string, component_id string"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_linked(prints: dict[int, int]) -> dict[int, int]:
    """Smallest id reachable over links of at most two bits, by comparing all pairs."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_all_pairs(spark):
    ship_package(spark)
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeÄé", k=4)) for _ in range(60)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(40)]
    for k in range(15):
        near = texts[k].split()
        near[len(near) // 2] = "changed"
        texts += [texts[k].upper(), " \t".join(near) + "\n", " ".join([*texts[k].split(), "end"])]
    texts += [None, "", " \x0b\x0c\r", "one", "ONE", "one two", "no break  ", " ".join(rng.choices(vocabulary, k=90_000)), "x" * 2_000_000]
    rows = [(k * 3 + 1, text, k, "own", "x") for k, text in enumerate(texts)]
    rng.shuffle(rows)
    prints = {doc: plain_fingerprint(text) for doc, text, *_ in rows}
    expected = {(doc, f"{prints[doc]:016x}", first) for doc, first in smallest_linked(prints).items()}
    again = [*rows, rows[0], rows[5], (None, "one", 0, None, None), (None, "only here without an id", 0, None, None)]
    got = simhash_components(spark.createDataFrame(again, DOCS).repartition(4)).collect()
    assert {tuple(r) for r in got if r.doc_id is not None} == expected
    assert len(got) == len(again)
    assert {r.component_id for r in got if r.doc_id is None} == {next(first for doc, print_, first in expected if print_ == f"{plain_fingerprint('one'):016x}"), None}
    assert simhash_components(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_links_between_crowded_fingerprints(spark, seed):
    """Fingerprints that agree in most bytes, so that postings hold many of them, the sign bit included."""
    rng = random.Random(seed)
    own = {rng.choice([0, 0xFF, 1 << 63]) << 0 ^ rng.getrandbits(5) << rng.choice([0, 6, 30, 59]) for _ in range(400)}
    signed = [(v - (1 << 64) if v >> 63 else v, k) for k, v in enumerate(sorted(own))]
    found = fingerprint_links(spark.createDataFrame(signed, "print long, doc_id long")).select(F.least("a", "b"), F.greatest("a", "b")).distinct().collect()
    by_id = {k: v for v, k in signed}
    expected = {(a, b) for a in by_id for b in by_id if a < b and ((by_id[a] ^ by_id[b]) & (1 << 64) - 1).bit_count() <= 2}
    assert expected and {tuple(r) for r in found} == expected
