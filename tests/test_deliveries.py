"""Loads that reject records, stop and go on, and the jobs that deliver rows. All records are made up or from the tables."""

from __future__ import annotations

import json
import sys
from collections import Counter

import duckdb
import pytest
from pyspark import cloudpickle

from lumbung.functions.text import WHITESPACE
from lumbung.labeling.model import StandInLabeller, stand_in_label_list
from lumbung.labeling.runner import LabellingFailed
from lumbung.operators.columns import resolve_value_column
from lumbung.plans.enrich import append_label_text, deliver_enriched, post_enriched_packages, post_enriched_rows
from lumbung.plans.export import export_packages_with_agencies, export_query
from lumbung.plans.records import RejectingTransport, deliver_records, records_with_rejections, rejecting, resume_record_load
from lumbung.sinks.files import read_jsonl_lines
from lumbung.sinks.http import LoadFailed, SinkAnswer, batch_bodies, load_batches, load_totals, post_batches, rejected_ids
from lumbung.sources.tables import MissingColumnsError, NotAQueryError

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LoggingTarget:
    """Writes down the first id of each post; refuses batches that hold ``refused`` until ``limit`` posts were made."""

    def __init__(self, log, refused=None, rejected=()):
        self.log, self.refused, self.rejected = str(log), refused, rejected

    def __call__(self, url, headers, body, timeout):
        ids = [r["id"] for r in json.loads(body)["rows"]]
        with open(self.log, "a") as out:
            out.write(f"{ids[0]}\n")
        if self.refused in ids:
            raise ConnectionError("no answer")
        return SinkAnswer(201, tuple(str(i) for i in ids if i in self.rejected))


def posts(log) -> list[int]:
    return sorted(int(line) for line in log.read_text().splitlines())


def numbered(spark, n):
    return batch_bodies(load_batches(spark.createDataFrame([(k,) for k in range(1, n + 1)], "id long"), ["id"], 10), ["id"], id_column="id")


def test_no_wave_starts_after_a_failed_one(spark, tmp_path):
    with pytest.raises(LoadFailed, match="load batch 9 .*no answer"):
        post_batches(numbered(spark, 400), "http://x", transport=LoggingTarget(tmp_path / "log", 85), max_retries=1, retry_delay=0, wave_batches=8)
    sent = posts(tmp_path / "log")
    assert sent.count(81) == 2 and max(sent) < 160 and set(range(1, 80, 10)) <= set(sent)


def test_a_stopped_load_goes_on_with_what_is_missing(spark, tmp_path):
    options = {"retry_delay": 0, "max_retries": 2, "wave_batches": 3, "receipt_log": str(tmp_path / "receipts"), "concurrency": 1}
    with pytest.raises(LoadFailed):
        post_batches(numbered(spark, 95), "http://x", transport=LoggingTarget(tmp_path / "first", 45), **options)
    assert posts(tmp_path / "first") == [1, 11, 21, 31, 41, 41, 41]
    receipts = post_batches(numbered(spark, 95), "http://x", transport=LoggingTarget(tmp_path / "second", rejected={50, 95}), **options)
    assert posts(tmp_path / "second") == [41, 51, 61, 71, 81, 91]
    assert load_totals(receipts).first().asDict() == {"total_records": 95, "loaded_records": 93, "failed_records": 2, "failed_batches": 0}
    kept = spark.read.parquet(options["receipt_log"])
    assert kept.count() == 7 + 6 and kept.where("batch_index = 5 and not loaded").count() == 3
    assert post_batches(numbered(spark, 95), "http://x", transport=LoggingTarget(tmp_path / "third"), **options).count() == 10
    assert not (tmp_path / "third").exists()


def test_answers_that_reject_records():
    assert rejected_ids(b'{"rejected": [7, "a"]}') == ("7", "a")
    assert rejected_ids(b"") == rejected_ids(b"[1]") == rejected_ids(b'{"rejected": "all"}') == rejected_ids(b"\xff") == ()


def test_rejected_records_become_dead_letters_alone(spark, tmp_path):
    rows = [(str(k), f"v{k}", ["L"]) for k in range(10, 45)] + [("12", "again", ["L"])]
    labelled = spark.createDataFrame(rows, "source_event_id string, raw_value string, labels array<string>")
    ids = spark.createDataFrame([("12",), ("12",), ("40",), ("absent",)], "source_event_id string")
    path = str(tmp_path / "dead")
    delivery = deliver_records(labelled, "http://x", path, RejectingTransport(), with_headers=rejecting(ids))
    assert delivery.totals == {"total_records": 36, "loaded_records": 33, "failed_records": 3, "failed_batches": 0, "dead_letter_records": 3}
    outcomes = {(r.source_event_id, r.raw_value): r.outcome for r in delivery.records.collect()}
    assert len(outcomes) == 36 and {k for k, v in outcomes.items() if v == "dead_letter"} == {("12", "v12"), ("12", "again"), ("40", "v40")}
    assert Counter(json.loads(r.line)["source_event_id"] for r in read_jsonl_lines(spark, path).collect()) == {"12": 2, "40": 1}
    clean = deliver_records(labelled, "http://x", path)
    assert clean.totals["dead_letter_records"] == 0 and clean.records.where("outcome = 'loaded'").count() == 36
    assert read_jsonl_lines(spark, path).count() == 3  # earlier dead letters stay when there are no new ones


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staged_events_into_a_rejecting_target(spark, tables_dir, folder):
    root = f"{tables_dir}/{folder}"
    refused = {i for (ids,) in duckdb.sql(f"select failed_ids from '{root}/load_receipts.parquet'").fetchall() for i in ids or () if i != "batch"}
    expected = Counter()
    for event, value in duckdb.sql(f"select source_event_id::varchar, raw_value from '{root}/event_staging.parquet'").fetchall():
        value = (value or "").strip(WHITESPACE)
        if event and value:
            expected[event, value, tuple(stand_in_label_list(value)), "dead_letter" if event in refused else "loaded"] += 1
    got = Counter((r.source_event_id, r.raw_value, tuple(r.labels), r.outcome) for r in records_with_rejections(spark, root).collect())
    assert got == expected and any(k[3] == "dead_letter" for k in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resumed_load_sends_the_batches_without_a_success(spark, tables_dir, folder):
    root = f"{tables_dir}/{folder}"
    entries = dict(duckdb.sql(f"select raw_value, labels from '{root}/label_dictionary.parquet' where column_name = 'raw_value' order by labelled_at, batch_index, entry_id").fetchall())
    events = duckdb.sql(f"select source_event_id, raw_value from '{root}/event_staging.parquet'").fetchall()
    records = sorted((i, key) for i, v in events if (key := (v or "").strip(WHITESPACE)) in entries and key)
    receipts = duckdb.sql(f"select run_id, batch_index, status_code from '{root}/load_receipts.parquet'").fetchall()
    newest = max(run for run, _, _ in receipts)
    loaded = {batch for run, batch, status in receipts if run == newest and status and 200 <= status <= 299}
    expected = Counter((k // 10 + 1, i, v, tuple(entries[v])) for k, (i, v) in enumerate(records) if k // 10 + 1 not in loaded)
    assert Counter((r.load_batch, r.source_event_id, r.raw_value, tuple(r.labels)) for r in resume_record_load(spark, root).collect()) == expected


def test_enriched_packages_are_posted_with_the_column_found(spark, tables_dir, capsys):
    root = f"{tables_dir}/sf0.001"
    packages = spark.read.parquet(f"{root}/tender_packages.parquet").orderBy("package_id").collect()
    rows = sorted(post_enriched_packages(spark, root).collect())
    assert f"'source_rows': {len(packages)}, 'output_rows': {len(packages)}, 'total_records': {len(packages)}" in capsys.readouterr().out
    for k, (package, row) in enumerate(zip(packages, rows, strict=True)):
        sent = json.loads(row.payload)
        key = (package.note or "").strip(WHITESPACE)
        assert (row.package_id, row.load_batch) == (package.package_id, k // 10 + 1)
        assert list(sent) == ["package_id", "package_name", "budget", "announced_at", "location", "note", "note_categorized"]
        assert (sent["package_name"], sent["note"]) == (package.package_name, package.note)
        assert json.loads(sent["note_categorized"]) == (stand_in_label_list(key) if key else [])


class Mute(StandInLabeller):
    def complete(self, request):
        raise RuntimeError("no answer")


def test_nothing_is_posted_when_labels_or_columns_fail(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id long, note string")
    target = LoggingTarget(tmp_path / "log")
    with pytest.raises(LabellingFailed):
        post_enriched_rows(df, ["id"], "id", "http://x", labeller=Mute(), transport=target)
    with pytest.raises(MissingColumnsError, match="absent"):
        post_enriched_rows(df, ["absent"], "id", "http://x", transport=target)
    assert not (tmp_path / "log").exists() and resolve_value_column(df, "rows", "id")[0] == "note"


def test_a_label_column_of_the_same_name_is_replaced_in_place(spark, capsys):
    df = spark.createDataFrame([(1, "old", " kopi "), (2, None, None)], "id long, name_categorized string, name string")
    labels = spark.createDataFrame([("name", "kopi", ["KOPI"])], "column_name string, raw_value string, labels array<string>")
    got = append_label_text(df, ["name"], labels)
    assert got.columns == df.columns and sorted(map(tuple, got.collect())) == [(1, '["KOPI"]', " kopi "), (2, "[]", None)]
    rows = deliver_enriched(spark, df, ["name"], "id", "rows")
    assert rows.columns == df.columns and "2 source rows, 2 output rows, 2 loaded" in capsys.readouterr().out


def test_query_over_two_tables_is_exported_with_a_report(spark, tables_dir, tmp_path, capsys):
    root = f"{tables_dir}/sf0.001"
    expected = duckdb.sql(
        f"select package_id, package_name, status, budget, nama_satker from '{root}/tender_packages.parquet' p left join '{root}/agency_export.parquet' a using (agency_id)"
    ).fetchall()
    assert sorted(map(tuple, export_packages_with_agencies(spark, root).collect())) == sorted(expected)
    assert f"'source_rows': {len(expected)}" in capsys.readouterr().out
    path = str(tmp_path / "lines")
    rows, report = export_query(spark, "select id, id * 2 as twice from range(25)", ["twice"], path)
    assert (report["source_rows"], report["projected_rows"], len(report["preview"]), report["loaded_records"]) == (25, 25, 10, 25)
    assert read_jsonl_lines(spark, path).count() == rows.count() == 25
    with pytest.raises(MissingColumnsError, match="a, b"):
        export_query(spark, "select 1 as one", ["b", "one", "a"], path)
    with pytest.raises(NotAQueryError):
        export_query(spark, " ; ", ["one"], path)
    assert read_jsonl_lines(spark, path).count() == 25
