"""File and HTTP sinks: exact round trips and batch receipts."""

from __future__ import annotations

import csv
import datetime
import decimal
import io
import json
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lumbung.sinks.files import (
    RECORD_COLUMNS,
    read_csv_records,
    read_jsonl_lines,
    write_csv_records,
    write_dead_letters,
    write_jsonl,
)
from lumbung.sinks.http import LoadFailed, _in_waves, batch_bodies, load_batches, normalize_columns, normalize_name, post_batches

# Test transports are defined here, so they travel to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp") + "/out"


def test_jsonl_keeps_every_key_and_writes_safe_values(spark):
    rows = [
        (1, "Jasa Survei", decimal.Decimal("1544240.00"), datetime.datetime(2024, 5, 1, 8, 30, 0),
         ["a", None], ("Jawa", None)),
        (2, None, None, datetime.datetime(2024, 5, 1, 8, 30, 0, 120), [], None),
        (3, "Pengadaan Kopi é \"q\"", decimal.Decimal("0.10"), None, None, ("Bali", "Denpasar")),
    ]
    df = spark.createDataFrame(
        rows,
        "id bigint, name string, budget decimal(18,2), at timestamp_ntz, tags array<string>, "
        "location struct<province:string,city:string>",
    )
    path = fresh("jsonl")
    assert write_jsonl(df, path) == 3
    got = sorted((json.loads(r["line"]) for r in read_jsonl_lines(spark, path).collect()), key=lambda d: d["id"])
    assert got == [
        {"id": 1, "name": "Jasa Survei", "budget": 1544240.0, "at": "2024-05-01T08:30:00",
         "tags": ["a", None], "location": {"province": "Jawa", "city": None}},
        {"id": 2, "name": None, "budget": None, "at": "2024-05-01T08:30:00.000120", "tags": [], "location": None},
        {"id": 3, "name": "Pengadaan Kopi é \"q\"", "budget": 0.1, "at": None, "tags": None,
         "location": {"province": "Bali", "city": "Denpasar"}},
    ]
    raw = [r["line"] for r in read_jsonl_lines(spark, path).collect()]
    assert any("é" in line for line in raw)  # non-ASCII is written as is
    write_jsonl(df.limit(1), path, "append")
    assert read_jsonl_lines(spark, path).count() == 4
    write_jsonl(df.limit(1), path, "overwrite")
    assert read_jsonl_lines(spark, path).count() == 1


def test_csv_round_trip_of_labelled_records(spark):
    stamp = datetime.datetime(2024, 1, 2, 3, 4, 5)
    rows = [
        ("1", "Jasa Survei, Pemetaan", ["SURVEI", "PEMETAAN"], 0.0, "stand-in", stamp),
        ("2", 'kata "kutip"\nbaris', ["KUTIP"], 0.0, "stand-in", stamp),
        ("3", "satu\r\ndua\rtiga", ["TIGA"], 0.0, "stand-in", stamp),
    ]
    df = spark.createDataFrame(
        rows,
        "source_event_id string, raw_value string, labels array<string>, confidence_score double, "
        "model_name string, categorized_at timestamp",
    )
    path = fresh("csv")
    assert write_csv_records(df.where("source_event_id = '1'"), path) == 1
    assert write_csv_records(df.where("source_event_id = '2'"), path, "append") == 1
    assert write_csv_records(df.where("source_event_id = '3'"), path, "append") == 1
    text = "".join(part.read_bytes().decode() for part in sorted(Path(path).glob("part-*")))
    assert list(csv.reader(io.StringIO(text, newline="")))[0] == RECORD_COLUMNS and text.count("source_event_id") == 1
    assert sorted(line[1] for line in csv.reader(io.StringIO(text, newline=""))) == sorted(["raw_value", *(r[1] for r in rows)])
    got = sorted(tuple(r) for r in read_csv_records(spark, path).collect())
    assert got == [
        ("1", "Jasa Survei, Pemetaan", '["SURVEI", "PEMETAAN"]', "0.0", "stand-in", "2024-01-02T03:04:05"),
        ("2", 'kata "kutip"\nbaris', '["KUTIP"]', "0.0", "stand-in", "2024-01-02T03:04:05"),
        ("3", "satu\r\ndua\rtiga", '["TIGA"]', "0.0", "stand-in", "2024-01-02T03:04:05"),
    ]


def test_dead_letters_only_written_when_there_are_some(spark):
    path = fresh("dead")
    empty = spark.createDataFrame([], "source_event_id string, raw_value string")
    assert write_dead_letters(empty, path) == 0
    some = spark.createDataFrame([("7", "x")], "source_event_id string, raw_value string")
    assert write_dead_letters(some, path) == 1
    assert write_dead_letters(empty, path) == 0
    assert read_jsonl_lines(spark, path).count() == 1


def test_normalized_names():
    cases = {"Nama Paket": "nama_paket", "  2024 Budget!! ": "col_2024_budget", "***": "column",
             "already_ok": "already_ok", "ÉTAT": "tat"}
    assert {k: normalize_name(k) for k in cases} == cases


def test_normalize_columns_keeps_first_position_last_value(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`A b` int, x int, `a-b` int")
    out = normalize_columns(df)
    assert out.columns == ["a_b", "x"]
    assert tuple(out.collect()[0]) == (3, 2)
    assert normalize_columns(out).columns == out.columns


class RefusingTransport:
    """Answers 503 for any body naming id 13, 200 otherwise."""

    def __call__(self, url, headers, body, timeout):
        rows = json.loads(body)["rows"]
        return 503 if any(r["id"] == 13 for r in rows) else 200


def test_post_batches_retries_and_reports_failed_batches(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(1, 31)], "id bigint, value string")
    bodies = batch_bodies(load_batches(df, ["id"], batch_size=10))
    receipts = post_batches(bodies, "http://api.invalid", transport=RefusingTransport(), max_retries=2,
                            retry_delay=0, on_error="dead_letter")
    got = {r["batch_index"]: (r["loaded"], r["attempts"], r["rows_sent"], r["status_code"])
           for r in receipts.collect()}
    assert got == {1: (True, 1, 10, 200), 2: (False, 3, 10, 503), 3: (True, 1, 10, 200)}
    with pytest.raises(LoadFailed, match="load batch 2"):
        post_batches(bodies, "http://api.invalid", transport=RefusingTransport(), max_retries=0, retry_delay=0)


def test_batch_bodies_hold_rows_in_id_order(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(25, 0, -1)], "Id bigint, `Nilai Teks` string")
    bodies = batch_bodies(load_batches(df, ["Id"], batch_size=10)).orderBy("batch_index").collect()
    decoded = [json.loads(b["body"])["rows"] for b in bodies]
    assert [len(d) for d in decoded] == [10, 10, 5]
    assert [r["id"] for d in decoded for r in d] == list(range(1, 26))
    assert set(decoded[0][0]) == {"id", "nilai_teks"}
    assert len({b["batch_key"] for b in bodies}) == 3


@pytest.mark.parametrize("size", [8000, 4000])
def test_many_tasks_write_one_wave_of_batches(spark, size):
    bodies = spark.range(1, 8001).select(F.col("id").alias("batch_index"), F.lit("{}").alias("body"))
    merges = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merges, "false")  # tiny partitions would be joined
    try:
        waves = list(_in_waves(bodies, size))
    finally:
        spark.conf.unset(merges)
    assert [wave.count() for wave in waves] == [size] * (8000 // size)
    assert all(wave.select(F.input_file_name()).distinct().count() > 1 for wave in waves)
