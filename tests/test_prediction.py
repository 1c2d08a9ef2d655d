"""Labels learned from stored values: held-out entries, and values and dictionaries at the edges."""

from __future__ import annotations

from pyspark.sql import functions as F

from lumbung.operators.dictionary import column_dictionary
from lumbung.operators.prediction import learn_phrases, predict_labels
from lumbung.plans.stored import predicted_labels
from lumbung.sources.tables import read_table

KNOWN = "raw_value string, labels array<string>"


def test_labels_of_held_out_entries_are_found(spark, tables_dir):
    known = column_dictionary(read_table(spark, f"{tables_dir}/sf0.1", "label_dictionary"), "raw_value")
    held = F.pmod(F.xxhash64("raw_value"), F.lit(10)) == 0
    truth = {r.raw_value: {x.lower() for x in r.labels if x and x.strip()} for r in known.where(held).collect()}
    given = {r.raw_value: {x.lower() for x in r.labels} for r in predict_labels(known.where(held), known.where(~held)).collect()}
    assert given.keys() == truth.keys()
    right = sum(len(given[v] & truth[v]) for v in truth)
    assert right >= 0.85 * sum(map(len, given.values()))
    assert right >= 0.85 * sum(map(len, truth.values()))


def test_unknown_phrases_blank_labels_and_empty_dictionaries(spark):
    known = spark.createDataFrame([("red car", ["Car"]), ("blue car", ["car", "Car"]), ("old car", ["Car", " ", None]), ("tea", ["Drink"])], KNOWN)
    values = spark.createDataFrame([("new CAR",), ("new CAR",), ("zzz",), ("tea",)], "raw_value string")
    got = {r.raw_value: (r.labels, r.confidence_score) for r in predict_labels(values, known).collect()}
    assert got == {"new CAR": (["Car"], 0.75), "zzz": (["Car"], 0.75), "tea": (["Drink"], 0.5)}
    assert {(tuple(r.labels), r.confidence_score) for r in predict_labels(values, known.limit(0)).collect()} == {((), 0.0)}


def test_only_staged_values_without_an_entry_are_labelled(spark, tables_dir):
    root = f"{tables_dir}/sf0.01"
    rows = predicted_labels(spark, root).collect()
    stored = {r.raw_value for r in read_table(spark, root, "label_dictionary").where("column_name = 'raw_value'").collect()}
    staged = {r.raw_value.strip() for r in read_table(spark, root, "event_staging").where("raw_value is not null").collect()} - {""}
    assert sorted(r.raw_value for r in rows) == sorted(staged - stored)
    assert all(r.labels and len(set(r.labels)) == len(r.labels) and 0 <= r.confidence_score <= 1 for r in rows)


def test_phrases_are_dealt_out_as_short_keys(spark):
    known = spark.createDataFrame([("red car", ["Car", "Red"]), ("old car", ["Car"]), ("car", ["CAR", None])], KNOWN)
    learned = learn_phrases(known)
    assert dict(learned.dtypes)["phrase"] == "bigint"
    key = spark.range(1).select(F.xxhash64(F.lit("car"))).first()[0]
    assert [[tuple(s) for s in r.signs] for r in learned.where(F.col("phrase") == key).collect()] == [[(0.75, "Car")]]
