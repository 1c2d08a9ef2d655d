"""The similarity join on texts that share most of their n-grams; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from lumbung.llm import ngram_join
from lumbung.llm.components import connected_components
from lumbung.session import ship_package


def phrase_texts() -> list[str]:
    """Different texts put together from the same phrases, and many edited copies of one of them."""
    rng = random.Random(11)
    phrases = [" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) for _ in range(150)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(400)]
    for _ in range(80):
        copy = texts[0].split()
        for at in rng.sample(range(len(copy)), rng.randint(0, 9)):
            copy[at] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    return texts


def components(texts: list[str], width: int, num: int) -> list[int]:
    """Component of each text by comparing all pairs."""
    sets = [{tuple(w[i : i + width]) for i in range(len(w) - width + 1)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for b, own in enumerate(sets):
        for a in range(b):
            if root[a] != root[b] and 100 * len(sets[a] & own) >= num * len(sets[a] | own):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("tile", [20, 8_192])
def test_only_texts_with_a_possible_partner_are_moved(spark, monkeypatch, tile):
    ship_package(spark)
    texts, edges = phrase_texts(), []

    def recorded(found):
        edges.append(found)
        return connected_components(found)

    monkeypatch.setattr(ngram_join, "TILE_SETS", tile)
    monkeypatch.setattr(ngram_join, "connected_components", recorded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in ngram_join.similar_components(docs, 3, 90, 100).collect()}
    assert got == dict(enumerate(components(texts, 3, 90)))
    moved = {node for edge in edges[0].collect() for node in edge}
    assert moved <= {0, *range(400, 480)}
