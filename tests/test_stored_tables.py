"""The keyed table and what is kept in it, label names and reasons of failed batches. All rows are made up or from the tables."""

from __future__ import annotations

import datetime
import json
import random
import re
import sys
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from reply_rules import judge

from lumbung.functions.text import WHITESPACE
from lumbung.labeling.model import StandInLabeller
from lumbung.labeling.runner import BEST_EFFORT, label_keys
from lumbung.operators.dictionary import reconcile_labels
from lumbung.plans import stored
from lumbung.sources.keyed import KeyedTable, hashed, ranges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS = "id long, version int, value string"


def test_updates_in_any_order_give_the_same_table(spark, tmp_path):
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(40)]), rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b"])) for _ in range(300)]
    newest: dict = {}
    for id_, *version in rows:
        rank = tuple((v is not None, v or 0 if k == 0 else v or "") for k, v in enumerate(version))
        newest[id_] = max(newest.get(id_, ((False, 0), (False, ""))), rank)
    expected = {(k, v[0][1] if v[0][0] else None, v[1][1] if v[1][0] else None) for k, v in newest.items()}
    for run in range(2):
        rng.shuffle(rows)
        table = KeyedTable(spark, str(tmp_path / f"t{run}"), ROWS, ["id"], ["version", "value"], hashed(5) if run else ranges(10))
        assert table.read().count() == table.lookup(spark.createDataFrame([(1,)], "id long")).count() == 0
        for part in (rows[:100], rows[100:], rows[50:150]):
            table.upsert(spark.createDataFrame(part, ROWS))
        assert {tuple(r) for r in table.read().collect()} == expected and table.read().count() == len(expected)


def test_updates_and_lookups_touch_only_their_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ROWS, ["id"], ["version"], ranges(10))
    assert table.upsert(spark.createDataFrame([(k, 1, "old") for k in range(100)], ROWS)) == 10
    before = table.current_files()
    assert table.upsert(spark.createDataFrame([(55, 2, "new"), (51, 0, "late"), (57, 1, "again")], ROWS)) == 1
    after = table.current_files()
    assert len(after) == 10 and [k for k in range(10) if before[k] != after[k]] == [5]
    keys = spark.createDataFrame([(55,), (51,), (57,), (1000,)], "id long")
    found = table.lookup(keys)
    assert {tuple(r) for r in found.collect()} == {(55, 2, "new"), (51, 1, "old"), (57, 1, "again")}
    assert all("bucket=5/" in f for f in found.inputFiles())
    # An update that stopped before its last step leaves a copy that nobody reads.
    Path(table.folder, "copy-unfinished", "bucket=5").mkdir(parents=True)
    assert table.read().count() == 100
    assert KeyedTable(spark, table.folder, ROWS, ["id"], ["version"], ranges(10)).read().count() == 100


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_event_has_its_newest_delivery(spark, tables_dir, tmp_path, folder):
    root = f"{tables_dir}/{folder}"
    labels = dict(duckdb.sql(f"select raw_value, labels from '{root}/label_dictionary.parquet' where column_name = 'raw_value' order by labelled_at, batch_index, entry_id").fetchall())
    newest: dict = {}
    for event, value, at in duckdb.sql(f"select source_event_id, raw_value, received_at from '{root}/event_staging.parquet'").fetchall():
        newest[event] = max(newest.get(event, (datetime.datetime.min, False, "")), (at, value is not None, value or ""))
    expected = {(e, v if some else None, at, tuple(labels.get(v.strip(WHITESPACE), ()) if v.strip(WHITESPACE) else ())) for e, (at, some, v) in newest.items()}

    def rows(df):
        return {(r.source_event_id, r.raw_value, r.received_at, tuple(r.labels)) for r in df.collect()}

    target = str(tmp_path / "events")
    got = stored.current_event_records(spark, root, target)
    assert rows(got) == expected and got.count() == len(expected)
    # Deliveries that come again, late and in parts change nothing.
    events = spark.read.parquet(f"{root}/event_staging.parquet")
    dictionary = spark.createDataFrame(list(labels.items()), "raw_value string, labels array<string>")
    table = stored.event_records(spark, target)
    for part in (events.where("source_event_id % 3 = 0"), events.orderBy(F.desc("received_at")).limit(50)):
        stored.apply_deliveries(table, part, dictionary)
    assert rows(table.read()) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_events_with_changed_labels_are_sent_again(spark, tables_dir, folder):
    root = f"{tables_dir}/{folder}"
    versions = defaultdict(list)
    for value, at, labels in duckdb.sql(f"select raw_value, labelled_at, labels from '{root}/label_dictionary.parquet' where column_name = 'raw_value' order by labelled_at, batch_index, entry_id").fetchall():
        versions[value].append((at, labels))
    newest: dict = {}
    for event, value, at in duckdb.sql(f"select source_event_id, raw_value, received_at from '{root}/event_staging.parquet'").fetchall():
        newest[event] = max(newest.get(event, (datetime.datetime.min, False, "")), (at, value is not None, value or ""))
    expected = {}
    for event, (received, some, value) in newest.items():
        known = versions.get(value.strip(WHITESPACE), [])
        then, now = next((x for at, x in reversed(known) if at <= received), []), known[-1][1] if known else []
        if then != now:
            expected[event] = (value if some else None, then, now)
    got = stored.resent_relabelled_events(spark, root).collect()
    assert {r.source_event_id: tuple(r)[1:] for r in got} == expected and len(got) == len(expected) > 0


def plain_names(entries: dict) -> dict:
    def category(label):
        return re.sub(f"[{re.escape(WHITESPACE)}]+", " ", label).lower()

    votes = Counter(s for labels in entries.values() for s in {(x or "").strip(WHITESPACE) for x in labels})
    names = {category(s): s for s in sorted(votes, key=lambda s: (votes[s], [-ord(c) for c in s] + [1])) if s}
    return {key: list(dict.fromkeys(names[category(s)] for x in labels if (s := (x or "").strip(WHITESPACE)))) for key, labels in entries.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_category_has_one_name(spark, tables_dir, folder):
    root = f"{tables_dir}/{folder}"
    entries = {(c, v): x for c, v, x in duckdb.sql(f"select column_name, raw_value, labels from '{root}/label_dictionary.parquet' order by labelled_at, batch_index, entry_id").fetchall()}
    got = stored.reconciled_dictionary(spark, root)
    assert {(r.column_name, r.raw_value): r.labels for r in got.collect()} == plain_names(entries)
    assert reconcile_labels(got).exceptAll(got).isEmpty() and reconcile_labels(got).count() == got.count()


def test_names_follow_votes_then_code_points(spark):
    rows = [("c", "1", [" Kopi", "KOPI", None]), ("c", "2", ["KOPI", "kopi  susu"]), ("d", "3", ["Kopi", "", "Kopi susu", "KOPI"]), ("d", "4", ["\t"]), ("d", "5", [])]
    got = reconcile_labels(spark.createDataFrame(rows, "column_name string, raw_value string, labels array<string>"))
    assert {r.raw_value: r.labels for r in got.collect()} == {"1": ["KOPI"], "2": ["KOPI", "Kopi susu"], "3": ["KOPI", "Kopi susu"], "4": [], "5": []}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failed_batches_name_the_texts_at_fault(spark, tables_dir, folder):
    root = f"{tables_dir}/{folder}"
    replies = {r.reply_id: r for r in spark.read.parquet(f"{root}/model_replies.parquet").collect()}
    batches = defaultdict(list)
    for r in sorted(replies.values(), key=lambda r: (r.attempt, r.reply_id)):
        batches[r.run_id, r.column_name, r.batch_index].append((r, judge(r.reply_text, list(r.requested_values))[0]))
    expected = {}
    for key, tries in batches.items():
        reply, code = tries[1] if tries[0][1] == "label_too_long" and len(tries) > 1 else tries[0]
        if code == "ok":
            continue
        at_fault = []
        if code in ("label_too_long", "duplicate_value", "missing_values"):
            found = [(m["raw_value"].strip(), [x.strip() for x in m["labels"]]) for m in json.loads(reply.reply_text)["mappings"] if isinstance(m, dict)]
            values = [v for v, _ in found]
            at_fault = {
                "label_too_long": [x for _, labels in found for x in labels if len(x.split()) > 5][:1],
                "duplicate_value": [v for k, v in enumerate(values) if v in values[:k]][:1],
                "missing_values": sorted(set(reply.requested_values) - set(values)),
            }[code]
        expected[key] = (code, at_fault)
    got = stored.failed_batch_reasons(spark, root).collect()
    assert {(r.run_id, r.column_name, r.batch_index): (r.error_type, r.culprits) for r in got} == expected
    assert all(r.message.strip() and all(text in r.message for text in r.culprits) for r in got)
    assert len({r.error_type for r in got if r.culprits}) >= 2


class NoAnswer(StandInLabeller):
    def complete(self, request):
        raise TimeoutError("the made-up endpoint is asleep")


def test_errors_hold_the_text_of_a_failed_call(spark):
    keys = spark.createDataFrame([("c", "a")], "column_name string, raw_value string")
    error = label_keys(keys, NoAnswer(), policy=BEST_EFFORT).errors.first()
    assert error.error_type == "call_error" and "the made-up endpoint is asleep" in error.error_message
