"""The filter audit against a plain version that applies every order; texts and labels are made up for the tests."""

from __future__ import annotations

import collections
import itertools
import random
import re

from lumbung.llm.filter_audit import audit_filters
from lumbung.session import ship_package
from lumbung.streaming.streams import table_stream

DOCS = "doc_id long, text string, lang string, digest int, part string"
LABELS = "doc_id long, quality int, toxic int, part string"


def failures(text: str | None, copied: bool) -> set[str]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": copied,
    }
    return {name for name, fails in checks.items() if fails}


def plain_audit(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    no_id = float("inf")
    first: dict = {}
    for doc, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", no_id), no_id if doc is None else doc)
    good = {doc for doc, quality, _, _ in labels if quality == 1 and doc is not None}
    toxic = {doc for doc, _, is_toxic, _ in labels if is_toxic == 1 and doc is not None}
    failed = [(lang or "", failures(text, first[text or ""] < (no_id if doc is None else doc)), doc) for doc, text, lang, *_ in docs]
    counts: dict = collections.defaultdict(collections.Counter)
    for part in {lang for lang, *_ in failed}:
        for order in map("".join, itertools.permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                row = counts[part, order, step]
                for _, fails, doc in (f for f in failed if f[0] == part):
                    gone, hit = bool(fails & set(order[: step - 1])), name in fails
                    removed = hit and not gone
                    row.update(kept=not gone and not hit, removed=removed, redundant=hit and gone, unique=fails == {name}, good=removed and doc in good, toxic=removed and doc in toxic)
    shapley: collections.Counter = collections.Counter()
    for (part, order, step), row in counts.items():
        shapley[part, order[step - 1]] += row["removed"]
    names = ("kept", "removed", "redundant", "unique", "good", "toxic")
    return {(*key, *(row[n] for n in names), shapley[key[0], key[1][key[2] - 1]]) for key, row in counts.items()}


def made_up_corpus() -> list[tuple]:
    rng = random.Random(8)
    texts = [None, "", "Short TEXT", "a #tag", "word " * 300, " ".join(f"w{k}" for k in range(250)), " ".join(f"W{k}" for k in range(220)) + " 5%", "é" * 400_000]
    rows = [(k, rng.choice(texts), rng.choice(["en", "de", None, ""]), k, "own") for k in range(80)]
    rng.shuffle(rows)
    return [*rows, rows[3], rows[10], (None, "a #tag", "en", 1, None), (None, "no id, no copy", "fr", 1, None), (None, "no id, no copy", "fr", 2, None)]


def test_every_order_matches_and_late_smaller_ids_retract(spark, tmp_path):
    ship_package(spark)
    docs = made_up_corpus()
    labels = [(k, k % 2, int(k % 5 == 0), "x") for k in range(0, 60)] + [(None, 1, 1, None), (4, None, None, None), (5, 0, 1, "again")]
    # Files in falling id order: nearly every copy is met before its first text, so verdicts are taken back.
    ordered = sorted(docs, key=lambda r: -1 if r[0] is None else -r[0])
    for n, at in enumerate(range(0, len(ordered), 20)):
        spark.createDataFrame(ordered[at : at + 20], DOCS).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    table = spark.createDataFrame(labels, LABELS)
    expected = plain_audit(docs, labels)
    for files in (1, 100):
        stream = table_stream(spark, str(tmp_path / "docs"), files)
        got = audit_filters(stream, table, str(tmp_path / f"run{files}")).collect()
        assert len(got) == len(expected) == 600 * 4
        assert {tuple(r) for r in got} == expected


def test_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "docs"))
    stream = table_stream(spark, str(tmp_path / "docs"))
    assert audit_filters(stream, spark.createDataFrame([], LABELS), str(tmp_path / "run")).count() == 0
