"""Labelling runs with scripted labellers: retries, repairs, policies and the dictionary."""

from __future__ import annotations

import json
import sys

import pytest
from pyspark import cloudpickle

from lumbung.labeling.model import ChatCompletionLabeller, StandInLabeller, stand_in_label_list
from lumbung.labeling.runner import BEST_EFFORT, LabellingFailed, label_keys
from lumbung.plans.enrich import enrich_rows

# Scripted labellers are defined here, so they travel to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def reply(values, labels_of=lambda v: [v.upper()]):
    return json.dumps({"column_description": "Kategori", "mappings": [
        {"raw_value": v, "labels": labels_of(v)} for v in values]})


class ScriptedLabeller:
    """Answers by column: 'good' well, 'long' with an over-long label until the repair re-ask,
    'stubborn' always over-long, 'broken' with invalid JSON."""

    model_name = "scripted"

    def complete(self, request):
        values, column = request["raw_values"], request["column_name"]
        if column == "broken":
            return "{not json"
        if column == "stubborn" or (column == "long" and not request["repair"]):
            return reply(values, lambda v: ["satu dua tiga empat lima enam"])
        return reply(values)


def keys_frame(spark, pairs):
    return spark.createDataFrame(pairs, "column_name string, raw_value string")


def statuses(labelling):
    return {(r["column_name"], r["batch_index"]): (r["status"], r["completions"], r["tries"], r["error_type"])
            for r in labelling.statuses.collect()}


def test_repair_re_ask_fixes_an_over_long_label(spark):
    keys = keys_frame(spark, [("good", "a"), ("good", "b"), ("long", "c"), ("long", "d"), ("long", "e")])
    run = label_keys(keys, ScriptedLabeller(), batch_size=2)
    assert statuses(run) == {
        ("good", 1): ("ok", 1, 1, None),
        ("long", 1): ("ok", 2, 1, None),
        ("long", 2): ("ok", 2, 1, None),
    }
    got = {(r["column_name"], r["raw_value"]): list(r["labels"]) for r in run.dictionary.collect()}
    assert got == {("good", "a"): ["A"], ("good", "b"): ["B"], ("long", "c"): ["C"], ("long", "d"): ["D"],
                   ("long", "e"): ["E"]}


def test_fail_fast_exhausts_tries_then_raises(spark):
    keys = keys_frame(spark, [("good", "a"), ("stubborn", "x"), ("broken", "y")])
    run = label_keys(keys, ScriptedLabeller(), batch_size=100, max_retries=3, raise_on_failure=False)
    assert statuses(run) == {
        ("good", 1): ("ok", 1, 1, None),
        ("stubborn", 1): ("error", 8, 4, "label_too_long"),
        ("broken", 1): ("error", 4, 4, "invalid_json"),
    }
    with pytest.raises(LabellingFailed, match="broken"):
        label_keys(keys, ScriptedLabeller(), batch_size=100, max_retries=3)


def test_best_effort_makes_one_try_per_batch(spark):
    keys = keys_frame(spark, [("good", "a"), ("stubborn", "x"), ("broken", "y")])
    run = label_keys(keys, ScriptedLabeller(), policy=BEST_EFFORT)
    assert statuses(run) == {
        ("good", 1): ("ok", 1, 1, None),
        ("stubborn", 1): ("error", 2, 1, "label_too_long"),
        ("broken", 1): ("error", 1, 1, "invalid_json"),
    }
    assert run.errors.count() == 2


def test_stand_in_rule():
    assert stand_in_label_list("Jasa Survei dan Pemetaan Lahan") == ["SURVEI", "LAHAN"]
    assert stand_in_label_list("kopi") == ["KOPI"]
    assert StandInLabeller().model_name == "stand-in"


def chat_transport(url, headers, body):
    """A chat-completions endpoint made up for the test: it labels every value by its first word."""
    prompt = json.loads(body)["messages"][-1]["content"]
    payload = json.loads(prompt[prompt.index('{"column_name"'):])
    values = payload["raw_values"]
    content = reply(values, lambda v: [v.split()[0]])
    return json.dumps({"choices": [{"message": {"content": content}}]}).encode()


def test_chat_completion_labeller_through_a_run(spark):
    labeller = ChatCompletionLabeller("made-up-model", "http://model.invalid/v1", transport=chat_transport)
    df = spark.createDataFrame([(1, " Jasa Survei "), (2, "Pengadaan Laptop"), (3, None), (4, "Jasa Survei")],
                               "id bigint, name string")
    rows = enrich_rows(df, ["name"], "id", labeller=labeller).rows
    got = {r["id"]: r["name_categorized"] for r in rows.collect()}
    assert got == {1: '["Jasa"]', 2: '["Pengadaan"]', 3: "[]", 4: '["Jasa"]'}


class StopsAfter(StandInLabeller):
    """Writes down each batch it is asked for, and fails the ones after the first few."""

    def __init__(self, log, answers):
        super().__init__()
        self.log, self.answers = log, answers

    def complete(self, request):
        with open(self.log, "a") as out:
            out.write(request["raw_values"][0] + "\n")
        if len(open(self.log).readlines()) > self.answers:
            raise RuntimeError("stopped")
        return super().complete(request)


def test_a_stopped_run_goes_on_with_its_stored_replies(spark, tmp_path):
    keys = spark.createDataFrame([("c", f"v{i}") for i in range(6)], "column_name string, raw_value string")
    options = {"batch_size": 1, "max_retries": 0, "concurrency": 1, "reply_log": str(tmp_path / "replies"), "calls_per_save": 2}
    with pytest.raises(LabellingFailed):
        label_keys(keys, StopsAfter(tmp_path / "first", 4), **options)
    labelling = label_keys(keys, StopsAfter(tmp_path / "second", 9), **options)
    assert len((tmp_path / "second").read_text().splitlines()) == 2
    assert {r.raw_value: r.labels for r in labelling.dictionary.collect()} == {f"v{i}": [f"V{i}"] for i in range(6)}
    assert labelling.statuses.count() == 6 and labelling.errors.count() == 0
