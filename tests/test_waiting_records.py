"""The list of waiting records against a plain version; replies and records are made up or from the tables."""

from __future__ import annotations

import datetime
import json
from collections import Counter

import pytest
from reply_rules import judge

from lumbung.functions.text import WHITESPACE
from lumbung.plans.streams import stream_waiting_records
from lumbung.streaming.streams import run_to_end
from lumbung.streaming.waiting import start_waiting_list, waiting_list

EVENTS = "source_event_id long, raw_value string"
REPLIES = "reply_id long, column_name string, requested_values array<string>, reply_text string, replied_at timestamp"
ENTRIES = "column_name string, raw_value string"


def plain_list(events, replies, entries) -> Counter:
    labelled = {r.raw_value for r in entries if r.column_name == "raw_value"}
    asked: dict = {}
    for r in {r.reply_id: r for r in replies if r.column_name == "raw_value"}.values():
        code = judge(r.reply_text, list(r.requested_values))[0]
        if code == "ok":
            labelled |= {m["raw_value"].strip() for m in json.loads(r.reply_text)["mappings"]}
        for value in set(r.requested_values):
            asked.setdefault(value, []).append((r.replied_at, r.reply_id, code))
    found = Counter()
    for r in events:
        value = (r.raw_value or "").strip(WHITESPACE)
        if r.source_event_id is not None and value and value not in labelled:
            tries = asked.get(value, [])
            found[str(r.source_event_id), value, max(tries)[2] if tries else None, len(tries)] += 1
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_of_the_tables(spark, tables_dir, folder):
    root = f"{tables_dir}/{folder}"
    tables = [spark.read.parquet(f"{root}/{t}.parquet").collect() for t in ("event_staging", "model_replies", "label_dictionary")]
    expected = plain_list(*tables)
    assert Counter(map(tuple, stream_waiting_records(spark, root).collect())) == expected and expected


def test_records_leave_the_list_once_labelled(spark, tmp_path):
    def answer(value):
        return json.dumps({"column_description": "d", "mappings": [{"raw_value": value, "labels": ["L"]}]})

    day = datetime.datetime(2024, 1, 1)
    steps = [
        ([(1, " a "), (1, "a"), (2, "b"), (3, "known"), (4, None)], [(1, "raw_value", ["a"], "", day), (1, "raw_value", ["a"], "", day)]),
        ([(5, "early")], [(2, "raw_value", ["a"], "{", day), (3, "note", ["b"], answer("b"), day), (4, "raw_value", ["x"], answer("x"), day)]),
        ([(6, "x"), (7, "a")], [(5, "raw_value", ["early"], answer("early"), day)]),
        ([(8, "c")], [(6, "raw_value", ["a"], answer("a"), day)]),
    ]
    expected = [
        {("1", "a", "empty_response", 1): 2, ("2", "b", None, 0): 1},
        {("1", "a", "invalid_json", 2): 2, ("2", "b", None, 0): 1, ("5", "early", None, 0): 1},
        {("1", "a", "invalid_json", 2): 2, ("2", "b", None, 0): 1, ("7", "a", "invalid_json", 2): 1},
        {("2", "b", None, 0): 1, ("8", "c", None, 0): 1},
    ]
    dictionary = spark.createDataFrame([("raw_value", "known"), ("note", "b")], ENTRIES)
    for (events, replies), waiting in zip(steps, expected, strict=True):
        spark.createDataFrame(events, EVENTS).write.mode("append").parquet(f"{tmp_path}/events")
        spark.createDataFrame(replies, REPLIES).write.mode("append").parquet(f"{tmp_path}/replies")
        streams = [spark.readStream.schema(s).parquet(f"{tmp_path}/{name}") for s, name in ((EVENTS, "events"), (REPLIES, "replies"))]
        run_to_end(start_waiting_list(*streams, dictionary, f"{tmp_path}/list", f"{tmp_path}/checkpoint"))
        assert Counter(map(tuple, waiting_list(spark, f"{tmp_path}/list").collect())) == waiting
