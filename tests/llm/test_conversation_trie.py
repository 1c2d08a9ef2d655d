"""The prefix trie against one built in memory; the chat turns are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pyarrow as pa
import pytest

from lumbung.llm.conversation_trie import SpillingQueue, conversation_trie, pass_to_parents
from lumbung.session import ship_package

TURNS = "conv_id long, turn long, role string, text string, depth string, a int, stretch int"


def plain_trie(turns: list[tuple], ids: set[int]) -> set[tuple]:
    spoken = collections.defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            spoken[conv].append((-1 if turn is None else turn, role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(spoken[c])) for c in ids | set(spoken)}
    members = collections.defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
    return {
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if paths[c] == node).encode()).hexdigest(),
        )
        for node, m in members.items()
    }


def made_up_chats() -> tuple[list[tuple], set[int]]:
    rng = random.Random(6)
    lines = ["hello", "hello  there", "", None, "what\tis\nthis", "Ünï cödé"]
    turns = []
    for conv in range(-3, 120):
        opening = [("user", "hello")] * (conv % 3)
        spoken = opening + [(rng.choice(["user", "assistant", None]), rng.choice(lines)) for _ in range(rng.randint(0, 5))]
        turns += [(conv * 7, None if k == 0 else k * 2, role, text, "own", 1, 2) for k, (role, text) in enumerate(spoken)]
    long = [(5, k, "user", f"{k} again", None, None, None) for k in range(60)]
    turns += [*long, *((6, *row[1:]) for row in long[:45]), *((8, *row[1:]) for row in long)]
    turns += [(None, 0, "user", "belongs nowhere", None, None, None), long[3], (9, 1, "user", "word " * 50_000, None, None, None)]
    return turns, {-21, 0, 5, 1000, 1001, 20_000_000}


@pytest.mark.parametrize("stretch", [4096, 7, 1])
def test_trie_matches_one_in_memory(spark, stretch):
    ship_package(spark)
    turns, ids = made_up_chats()
    rng = random.Random(1)
    rng.shuffle(turns)
    conversations = spark.createDataFrame([(c, "x") for c in [*ids, *ids, None]], "conv_id long, turn string")
    got = conversation_trie(spark.createDataFrame(turns, TURNS).repartition(5), conversations, stretch).collect()
    expected = plain_trie(turns, ids)
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_without_conversations_there_is_no_node(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_queue_returns_entries_by_key_after_spilling():
    rng = random.Random(2)
    entries = [((rng.randint(0, 40), 0, 0), k, -k) for k in range(1000)]
    queue = SpillingQueue(limit=37)
    for entry in entries[:900]:
        queue.push(entry)
    found = []
    for key in range(41):
        found += queue.pop_equal((key, 0, 0))
        if key == 20:  # entries for later keys arrive in between
            entries[900:] = [((21 + e[1] % 20, 0, 0), *e[1:]) for e in entries[900:]]
            for entry in entries[900:]:
                queue.push(entry)
    assert queue.spills > 10 and sorted(found) == sorted(entries) and [e[0] for e in found] == sorted(e[0] for e in entries)


def test_totals_do_not_depend_on_what_fits_in_memory():
    """A star of chains: 50 chains of 4 nodes under one root."""
    rows = [(d, k, d, k if d > 1 else 0, d - 1, int(d == 4), 1) for d in (4, 3, 2, 1) for k in range(50)] + [(0, 0, 0, None, None, 0, 0)]
    names = ["depth", "a", "b", "pa", "pb", "leaves", "saved"]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows[k : k + 7]], pa.schema([(n, pa.int64()) for n in names])) for k in range(0, len(rows), 7)]
    few, many = ([r for b in pass_to_parents(limit)(iter(batches)) for r in b.to_pylist()] for limit in (3, 10_000))
    assert few == many and few[-1] == {"a": 0, "b": 0, "leaves": 50, "saved": 200}
