"""Results of the reports, dry runs, exports and scans against plain rules over the tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from reply_rules import judge

from lumbung.functions.text import WHITESPACE
from lumbung.labeling.model import stand_in_label_list
from lumbung.plans import enrich, export, inspect, live, records, report, streams
from lumbung.sinks.files import read_jsonl_lines
from lumbung.sources.tables import MissingColumnsError, source_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, tables_dir):
    return f"{tables_dir}/{request.param}"


def rows_of(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def key(value):
    return (value or "").strip(WHITESPACE) or None


def staged(spark, root):
    """(id, value) of the records of the staged events, in id order."""
    found = [(r.source_event_id, key(r.raw_value)) for r in rows_of(spark, root, "event_staging")]
    return sorted((i, v) for i, v in found if i is not None and v)


def test_column_report_counts_values_and_batches(spark, root):
    packages = rows_of(spark, root, "tender_packages")
    got = report.report_package_columns(spark, root).collect()
    assert [r.column_name for r in got] == ["package_name", "supplier_name", "status", "note"]
    for r in got:
        values = {key(p[r.column_name]) for p in packages} - {None}
        assert (r.input_description, r.total_values, r.total_batches, r.failed_batches) == (None, len(values), -(-len(values) // 100), 0)
        assert r.column_description


def test_record_etl_summary_adds_up(spark, root):
    found = staged(spark, root)
    assert tuple(records.record_etl_summary(spark, root).first()) == (len(found), len({v for _, v in found}), len(found), 0, "jsonl", len(found), 0, 0)


def test_enrichment_dry_run_saves_all_rows_and_its_summary(spark, root, tmp_path, capsys):
    packages = rows_of(spark, root, "tender_packages")
    values = {key(p.package_name) for p in packages} - {None}
    expected = ("categorize_to_api", len(packages), len(packages), ["package_name"], len(values), 0)
    assert tuple(enrich.enrich_packages_dry_run(spark, root).first()) == expected
    source = spark.read.parquet(f"{root}/tender_packages.parquet")
    assert tuple(enrich.enrich_rows_dry_run(source, ["package_name"], "package_id", str(tmp_path)).first()) == expected
    saved = {(r := json.loads(line.line))["package_id"]: json.loads(r["package_name_categorized"]) for line in read_jsonl_lines(spark, f"{tmp_path}/rows").collect()}
    assert saved == {p.package_id: stand_in_label_list(k) if (k := key(p.package_name)) else [] for p in packages}
    summary = json.loads(spark.read.text(f"{tmp_path}/summary.json").first().value)
    assert (summary["saved_rows"], summary["labelled_values"], summary["sent_rows"]) == (len(packages), len(values), 0)
    assert capsys.readouterr().out.count("dry run row:") == 20


@pytest.mark.parametrize("limit", [None, 7])
def test_export_dry_run_counts_rows(spark, root, limit, capsys):
    total = limit or len(rows_of(spark, root, "tender_packages"))
    assert tuple(export.dry_run_packages(spark, root, limit, 5).first()) == ("raw_to_api", limit, 5, total, 5, [], 0)
    out = capsys.readouterr().out
    assert f'"saved_rows": {total}' in out and out.count("dry run row:") == 5


def test_ordered_export_holds_every_package_in_order(spark, root):
    packages = sorted(rows_of(spark, root, "tender_packages"), key=lambda p: p.package_id)
    got = sorted(export.export_packages_ordered(spark, root).collect())
    assert [(r.load_rank, r.batch_index) for r in got] == [(k + 1, k // 10 + 1) for k in range(len(packages))]
    for r, p in zip(got, packages, strict=True):
        sent = json.loads(r.payload)
        assert list(sent) == export.ORDERED_EXPORT_COLUMNS
        assert (sent["package_id"], sent["package_name"], sent["tags"]) == (p.package_id, p.package_name, p.tags)
        assert sent["budget"] == (None if p.budget is None else float(p.budget))
        assert sent["announced_at"] == (p.announced_at and p.announced_at.isoformat())
        assert sent["location"] == (p.location and p.location.asDict())


def test_table_scan_is_ranked_in_order(spark, root):
    events = rows_of(spark, root, "event_staging")
    got = sorted(inspect.scan_staged_events(spark, root).collect(), key=lambda r: r.scan_rank)
    assert [r.scan_rank for r in got] == list(range(1, len(events) + 1))
    assert [r.received_at for r in got] == sorted(e.received_at for e in events)
    assert Counter(tuple(r)[:3] for r in got) == Counter((e.source_event_id, e.raw_value, e.received_at) for e in events)
    with pytest.raises(MissingColumnsError, match="Raw_Value"):
        source_table(spark.read.parquet(f"{root}/event_staging.parquet"), ["Raw_Value"])


def test_dead_letters_are_the_rejected_labelled_records(spark, root):
    refused = {i for r in rows_of(spark, root, "load_receipts") for i in r.failed_ids or () if i != "batch"}
    labels = {}
    for e in sorted(rows_of(spark, root, "label_dictionary"), key=lambda e: (e.labelled_at, e.batch_index, e.entry_id)):
        if e.column_name == "raw_value":
            labels[e.raw_value] = tuple(e.labels)
    expected = Counter((str(i), v, labels[v], 0.0, "labeler-large-v2") for i, v in staged(spark, root) if str(i) in refused and v in labels)
    got = Counter((r.source_event_id, r.raw_value, tuple(r.labels), r.confidence_score, r.model_name) for r in export.dead_letter_records(spark, root).collect())
    assert got == expected


def test_load_batches_are_full_and_keyed_by_content(spark, root):
    found = staged(spark, root)
    got = sorted(inspect.staged_load_batches(spark, root).collect())
    assert [(r.load_rank, r.source_event_id, r.batch_index) for r in got] == [(k + 1, str(i), k // 10 + 1) for k, (i, _) in enumerate(found)]
    by_key = defaultdict(set)
    for r in got:
        by_key[r.batch_key].add(tuple(found[(r.batch_index - 1) * 10 : r.batch_index * 10]))
    assert all(len(contents) == 1 for contents in by_key.values()) and len({r.batch_index for r in got}) >= len(by_key)


def test_frequent_values_are_those_above_the_share(spark, root):
    counts = Counter(k for e in rows_of(spark, root, "event_staging") if (k := key(e.raw_value)))
    total = sum(counts.values())
    got = {r.raw_value: (r.approx_rows, r.share) for r in inspect.frequent_staged_values(spark, root).collect()}
    assert got == {v: (n, pytest.approx(n / total)) for v, n in counts.items() if n >= 0.01 * total} and got


def test_streamed_verdicts_match_the_rules(spark, root):
    replies = {r.reply_id: r for r in rows_of(spark, root, "model_replies")}
    got = streams.stream_validate_replies(spark, root).collect()
    assert len(got) == len(replies)
    assert {r.reply_id: (r.error_code, r.column_description) for r in got} == {i: judge(r.reply_text, list(r.requested_values)) for i, r in replies.items()}


def test_live_enrichment_uses_the_stand_in_without_an_endpoint(spark, root):
    packages, events = rows_of(spark, root, "tender_packages"), rows_of(spark, root, "event_staging")
    got = live.enrich_packages_and_events(spark, root).collect()
    values = [key(p.package_name) for p in packages] + [key(e.raw_value) for e in events]
    texts = Counter(r[-1] for r in got)
    assert len(got) == len(values)
    assert Counter(tuple(json.loads(t)) for t in texts.elements()) == Counter(tuple(stand_in_label_list(v)) if v else () for v in values)
