"""Jobs over stored replies against plain rules, on the tables and on the copy with nulls and repeats."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from reply_rules import judge

from lumbung.operators.dictionary import reply_versions
from lumbung.operators.replies import accepted_mappings
from lumbung.plans import stored
from lumbung.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark, tables_dir):
    """The folder, and its distinct replies as (reply, error code, description), by batch in attempt order."""
    folder = f"{tables_dir}/{request.param}"
    replies = {r.reply_id: r for r in read_table(spark, folder, "model_replies").collect()}
    batches = defaultdict(list)
    for r in sorted(replies.values(), key=lambda r: (r.attempt, r.reply_id)):
        batches[r.run_id, r.column_name, r.batch_index].append((r, *judge(r.reply_text, list(r.requested_values))))
    return folder, batches


def mappings(reply):
    found = json.loads(reply.reply_text)["mappings"]
    return [(m["raw_value"].strip(), [x.strip() for x in m["labels"]]) for m in found]


def flat(batches):
    return [entry for tries in batches.values() for entry in tries]


def test_accepted_and_unrequested_mappings(spark, log):
    folder, batches = log
    accepted = [(r, i, *m) for r, code, _ in flat(batches) if code == "ok" for i, m in enumerate(mappings(r), 1)]
    got = stored.accepted_reply_mappings(spark, folder).collect()
    assert sorted((g.reply_id, g.mapping_rank, g.raw_value, g.labels) for g in got) == sorted((r.reply_id, i, v, x) for r, i, v, x in accepted)
    got = stored.values_not_requested(spark, folder).collect()
    assert sorted((g.reply_id, g.raw_value, g.labels) for g in got) == sorted((r.reply_id, v, x) for r, _, v, x in accepted if v not in r.requested_values)


def test_values_left_out(spark, log):
    folder, batches = log
    expected = []
    for r, code, _ in flat(batches):
        if code == "missing_values":
            left = sorted(set(r.requested_values) - {v for v, _ in mappings(r)})
            expected += [(r.reply_id, v, i) for i, v in enumerate(left, 1)]
    assert sorted(map(tuple, stored.values_left_out(spark, folder).collect())) == sorted(expected)


def test_repairs_alternate_along_long_labels(spark, log):
    folder, batches = log
    expected = []
    for tries in batches.values():
        repairing = False
        for r, code, _ in tries:
            if code == "label_too_long":
                expected.append((r.reply_id, repairing, "fail_try" if repairing else "repair"))
            repairing = code == "label_too_long" and not repairing
    assert sorted(map(tuple, stored.long_label_repairs(spark, folder).collect())) == sorted(expected)


def tries_of(codes):
    """(status, completions, tries) of one batch under the policy with four tries."""
    at = tries = 0
    while at < len(codes) and tries < 4:
        tries += 1
        code, at = codes[at], at + 1
        if code == "label_too_long":
            if at == len(codes):
                return "incomplete", at, tries
            code, at = codes[at], at + 1
        if code == "ok":
            return "ok", at, tries
    return ("failed" if tries == 4 else "incomplete"), at, tries


def test_retried_batches(spark, log):
    folder, batches = log
    expected = {key: tries_of([code for _, code, _ in tries]) for key, tries in batches.items()}
    aborted = {key[0] for key, (status, *_) in expected.items() if status == "failed"}
    got = {(g.run_id, g.column_name, g.batch_index): tuple(g)[3:] for g in stored.fail_fast_batches(spark, folder).collect()}
    assert got == {key: (*value, key[0] in aborted) for key, value in expected.items()}


def test_batches_with_one_try(spark, log):
    folder, batches = log
    expected = []
    for key, tries in batches.items():
        used = tries[: 2 if tries[0][1] == "label_too_long" else 1]
        code = used[-1][1]
        good = code == "ok"
        expected.append((*key, len(tries[0][0].requested_values), "ok" if good else "error", None if good else code, len(used)))
    assert sorted(map(tuple, stored.best_effort_batches(spark, folder).collect()), key=repr) == sorted(expected, key=repr)


def test_outcomes_of_replies(spark, log):
    folder, batches = log
    expected = defaultdict(lambda: (set(), set(), set()))
    for r, code, _ in flat(batches):
        for found, value in zip(expected[r.run_id, r.column_name, code], (r.reply_id, r.batch_index, r.model_name), strict=True):
            found.add(value)
    got = {(g.run_id, g.column_name, g.error_code): (g.replies, g.batches, g.model_names) for g in stored.outcomes_of_replies(spark, folder).collect()}
    assert got == {key: (len(a), len(b), sorted(c)) for key, (a, b, c) in expected.items()}


def test_batches_without_an_accepted_reply(spark, log):
    folder, batches = log
    expected = [(*key, len({r.attempt for r, *_ in tries}), tries[-1][0].attempt, tries[-1][1])
                for key, tries in batches.items() if all(code != "ok" for _, code, _ in tries)]
    assert sorted(map(tuple, stored.batches_to_request_again(spark, folder).collect())) == sorted(expected)


def test_summary_of_labelled_columns(spark, log):
    folder, batches = log
    columns = defaultdict(list)
    for (run, column, batch), tries in sorted(batches.items()):
        columns[run, column].append((tries, next((text for _, code, text in tries if code == "ok"), None)))
    expected = []
    for key, found in columns.items():
        values = {v for tries, _ in found for r, *_ in tries for v in r.requested_values}
        kept = [text for _, text in found if text is not None]
        expected.append((*key, len(values), len(found), len(found) - len(kept), kept[0] if kept else None))
    assert sorted(map(tuple, stored.labelled_column_summary(spark, folder).collect()), key=repr) == sorted(expected, key=repr)


def test_latest_labels_win_in_the_merged_dictionary(spark, log):
    folder, batches = log
    best = {}

    def offer(key, order, value):
        if key not in best or order > best[key][0]:
            best[key] = order, value

    for e in read_table(spark, folder, "label_dictionary").collect():
        offer((e.column_name, e.raw_value), (e.labelled_at, 0, e.batch_index, e.entry_id), (e.labels, "dictionary", e.labelled_at))
    for r, code, _ in flat(batches):
        if code == "ok":
            for value, labels in mappings(r):
                offer((r.column_name, value), (r.replied_at, 1, r.batch_index, r.reply_id), (labels, "reply", r.replied_at))
    got = {(g.column_name, g.raw_value): tuple(g)[2:] for g in stored.upserted_dictionary(spark, folder).collect()}
    assert got == {key: value for key, (_, value) in best.items()}


reading_jobs = pytest.mark.parametrize("job", [
    stored.outcomes_of_replies,
    stored.accepted_reply_mappings,
    stored.values_not_requested,
    stored.values_left_out,
    lambda spark, root: reply_versions(accepted_mappings(read_table(spark, root, "model_replies"))),  # as upserted
])


@reading_jobs
def test_a_reply_is_parsed_once_whatever_uses_its_verdict(spark, tables_dir, capsys, job):
    job(spark, f"{tables_dir}/sf0.001").explain(extended=True)
    plan = capsys.readouterr().out.split("Optimized Logical Plan")[1].split("Physical Plan")[0]
    assert plan.count("parseJson") == 2  # alone, and with another value behind


@reading_jobs
def test_replies_are_read_by_as_many_tasks_as_the_session_allows(spark, tables_dir, capsys, job):
    result = job(spark, f"{tables_dir}/sf0.001")
    result.explain()
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    # Spark may merge the tasks of its own shuffles, not of one with a given number.
    assert "Exchange hashpartitioning(reply_id" in (plan := capsys.readouterr().out)
    assert f", {tasks}), REPARTITION_BY_NUM" in plan


@reading_jobs
def test_mappings_of_one_shape_are_read_in_one_go(spark, tables_dir, capsys, job):
    job(spark, f"{tables_dir}/sf0.001").explain(extended=True)
    plan = capsys.readouterr().out.split("Optimized Logical Plan")[1].split("Physical Plan")[0]
    assert "ArrayType(StructType(StructField(raw_value" in plan


def test_most_replies_are_parsed_a_single_time(spark, tables_dir, capsys):
    stored.values_not_requested(spark, f"{tables_dir}/sf0.001").explain(extended=True)
    plan = capsys.readouterr().out.split("Optimized Logical Plan")[1].split("Physical Plan")[0]
    # Only text that holds a null of its own can close the array it is read in.
    condition, second = plan.split("parseJson")[1:]
    assert "NOT Contains(reply_text" in condition
