"""Cases that once went wrong: replies, load keys, stream dictionaries and table-mode reports.

All replies, records and failures here are made up for the tests.
"""

from __future__ import annotations

import datetime
import json
import os
import sys

import pytest
from pyspark import cloudpickle

from lumbung.labeling.model import StandInLabeller
from lumbung.operators.joins import label_records
from lumbung.operators.replies import validate_responses
from lumbung.plans.report import column_report
from lumbung.sinks.http import LoadFailed, batch_bodies, load_batches, post_batches
from lumbung.streaming.streams import run_to_end, start_record_etl

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks get the labellers below by value


class ExtraValues(StandInLabeller):
    """Also maps a value that nobody asked for."""

    def complete(self, request):
        reply = json.loads(super().complete(request))
        if "later" not in request["raw_values"]:
            reply["mappings"].append({"raw_value": "later", "labels": ["WRONG"]})
        return json.dumps(reply)


class FailsOn(StandInLabeller):
    """Fails every batch that holds one value, until a file exists."""

    def __init__(self, value, flag):
        super().__init__()
        self.value, self.flag = value, flag

    def complete(self, request):
        if self.value in request["raw_values"] and not os.path.exists(self.flag):
            raise RuntimeError("no answer")
        return super().complete(request)


class RefusesSecond:
    def __call__(self, url, headers, body, timeout):
        with open(url.split("//")[1].split("/api")[0], "a") as log:
            log.write(body.decode() + "\n")
        return 500 if b'2}' in body else 200


def test_text_that_opens_another_element_is_no_valid_reply(spark):
    good = '{"column_description": "d", "mappings": [{"raw_value": "x", "labels": ["X"]}]}'
    rows = [(1, good, ["x"]), (2, good + ",0] trailing", ["x"]), (3, good + ", 1", ["x"])]
    got = {r.reply_id: r.error_code for r in validate_responses(spark.createDataFrame(rows, "reply_id long, reply_text string, requested_values array<string>")).collect()}
    assert got == {1: "ok", 2: "invalid_json", 3: "invalid_json"}


def test_run_time_is_the_same_moment_in_any_zone(spark):
    records = spark.createDataFrame([("1", "a")], "source_event_id string, raw_value string")
    labels = spark.createDataFrame([("a", ["A"])], "raw_value string, labels array<string>")
    stamp = label_records(records, labels, "m").selectExpr("unix_timestamp(categorized_at) t").first().t
    assert abs(stamp - datetime.datetime.now().timestamp()) < 600


def test_table_mode_labels_padding_and_fills_batches(spark):
    rows = [(t,) for t in ["\t", " a ", "a", "a\t", "\u00a0", None, "  ", "b"]]
    got = {r.raw_value: (r.labels, r.batch_index) for r in column_report(spark.createDataFrame(rows, "v string"), {"v": None}, batch_size=2, cast_values=True).dictionary.collect()}
    assert set(got) == {"\t", "a", "a\t", "\u00a0", "b"} and got["\t"][0] == [""] and got["a\t"][0] == ["A"]
    sizes = [b for _, b in got.values()]
    assert sorted(sizes) == [1, 1, 2, 2, 3]


def test_batch_keys_leave_out_the_run_time(spark):
    def keys(time):
        rows = load_batches(spark.createDataFrame([("1", time), ("2", time)], "id string, categorized_at string"), ["id"], 1)
        return [r.batch_key for r in batch_bodies(rows, ["id", "categorized_at"], unkeyed=["categorized_at"]).orderBy("batch_index").collect()]

    assert keys("t1") == keys("t2") and len(set(keys("t1"))) == 2


def test_a_failing_load_stops(spark, tmp_path):
    rows = load_batches(spark.createDataFrame([(k,) for k in range(1, 7)], "a int"), ["a"], 1)
    log = tmp_path / "posts"
    with pytest.raises(LoadFailed):
        post_batches(batch_bodies(rows, ["a"]), f"x://{log}", transport=RefusesSecond(), max_retries=1, retry_delay=0, concurrency=1)
    assert len(log.read_text().splitlines()) == 3  # the first batch, then the second twice


def stream(spark, folder, rows, labeller):
    spark.createDataFrame(rows, "source_event_id long, raw_value string").write.mode("append").parquet(f"{folder}/in")
    events = spark.readStream.schema("source_event_id long, raw_value string").parquet(f"{folder}/in")
    run_to_end(start_record_etl(events, f"{folder}/out", f"{folder}/check", f"{folder}/labels", labeller=labeller))
    return sorted((r.source_event_id, tuple(r.labels)) for r in spark.read.parquet(f"{folder}/out").collect())


def test_unrequested_values_do_not_repeat_rows(spark, tmp_path):
    assert stream(spark, tmp_path, [(1, "now")], ExtraValues()) == [("1", ("NOW",))]
    assert stream(spark, tmp_path, [(2, "later")], ExtraValues()) == [("1", ("NOW",)), ("2", ("LATER",))]


def test_records_of_a_failed_batch_wait_for_the_next(spark, tmp_path):
    labeller = FailsOn("bad", str(tmp_path / "answers"))
    assert stream(spark, tmp_path, [(1, "bad")], labeller) == []
    assert spark.read.parquet(f"{tmp_path}/labels-errors").count() == 1
    (tmp_path / "answers").touch()
    assert stream(spark, tmp_path, [(2, "good")], labeller) == [("1", ("BAD",)), ("2", ("GOOD",))]
