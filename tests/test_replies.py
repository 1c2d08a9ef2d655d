"""The Spark reply validator against a plain-Python statement of the reply rules."""

from __future__ import annotations

import json
import os

import pytest

from lumbung.functions.text import WORD_PATTERN, has_more_words, word_count
from lumbung.operators.replies import judge_replies, validate_responses
from lumbung.sources.tables import read_table
from reply_rules import judge

REQUESTED = ["Jasa Survei", "Pengadaan Laptop"]

# Replies made up for the test: one or more for every rule, in rule order.
MADE_UP = [
    "",
    "   \n",
    "not json",
    '{"column_description": "x", "mappings": []} trailing',
    "```json\n{}\n```",
    "[1, 2]",
    '"text"',
    '{"mappings": [{"raw_value": "Jasa Survei", "labels": ["SURVEI"]}]}',
    '{"column_description": "   ", "mappings": [{"raw_value": "a", "labels": ["A"]}]}',
    '{"column_description": 5, "mappings": [{"raw_value": "a", "labels": ["A"]}]}',
    '{"column_description": "Kategori", "mappings": []}',
    '{"column_description": "Kategori", "mappings": {"raw_value": "a"}}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei"}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": "SURVEI"}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": []}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": [1]}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": " ", "labels": ["A"]}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": ["A"], "x": 1}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": ["satu dua tiga empat lima enam"]}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": ["A"]}, '
    '{"raw_value": " Jasa Survei ", "labels": ["B"]}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": ["SURVEI"]}]}',
    '{"column_description": " Kategori ", "mappings": [{"raw_value": "Jasa Survei", "labels": ["SURVEI"]}, '
    '{"raw_value": "Pengadaan Laptop", "labels": ["LAPTOP", ""]}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": ["A"]}, '
    '{"raw_value": "Pengadaan Laptop", "labels": ["B"]}, {"raw_value": "Lain", "labels": ["C"]}]}',
    '{"column_description": "Kategori", "column_description": "Lagi", "mappings": '
    '[{"raw_value": "Jasa Survei", "labels": ["A"]}, {"raw_value": "Pengadaan Laptop", "labels": ["B"]}]}',
    # Text that closes the array it is read in, and mappings that only together have every part.
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": ["A"]}]}, null] {}',
    '{"column_description": "null", "mappings": [{"raw_value": "Jasa Survei", "labels": ["null"]}, {"raw_value": "Pengadaan Laptop", "labels": ["B"]}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": ["A"]}, {"raw_value": "Pengadaan Laptop", "labels": []}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": ["A"]}, {"labels": ["B"]}]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": ["A"]}, null]}',
    '{"column_description": "Kategori", "mappings": [{"raw_value": "Jasa Survei", "labels": ["satu\u3000dua\u00a0tiga é lima \u200b"]}]}',
]


def test_made_up_replies_follow_the_rules(spark):
    rows = [(i, 0, "c", 1, 1, REQUESTED, text) for i, text in enumerate(MADE_UP)]
    df = spark.createDataFrame(
        rows,
        "reply_id bigint, run_id bigint, column_name string, batch_index int, attempt int, "
        "requested_values array<string>, reply_text string",
    )
    got = {r["reply_id"]: (r["error_code"], r["column_description"]) for r in validate_responses(df).collect()}
    want = {i: judge(text, REQUESTED) for i, text in enumerate(MADE_UP)}
    assert got == want


def test_accepted_reply_mappings_are_stripped(spark):
    text = json.dumps(
        {"column_description": "K", "mappings": [{"raw_value": " Jasa Survei ", "labels": ["SURVEI"]},
                                                 {"raw_value": "Pengadaan Laptop", "labels": ["LAPTOP"]}]}
    )
    df = spark.createDataFrame([(REQUESTED, text)], "requested_values array<string>, reply_text string")
    judged = judge_replies(df).collect()[0]
    assert judged["error_code"] == "ok"
    assert [m["raw_value"] for m in judged["mappings"]] == REQUESTED


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stored_replies_follow_the_rules(spark, tables_dir, folder_name):
    folder = f"{tables_dir}/{folder_name}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    replies = read_table(spark, folder, "model_replies")
    got = {r["reply_id"]: (r["error_code"], r["column_description"]) for r in validate_responses(replies).collect()}
    want = {}
    for r in replies.select("reply_id", "reply_text", "requested_values").collect():
        want[r["reply_id"]] = judge(r["reply_text"], list(r["requested_values"]))
    assert got == want


def test_words_end_at_every_whitespace_character_and_no_other(spark):
    texts = [f"a{chr(c)}b" for c in range(1, 0x3100)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", word_count("text"), has_more_words("text", 1)).collect()
    assert [tuple(r) for r in rows] == [(t, len(t.split()), len(t.split()) > 1) for t in texts]
    # Most characters are printable ASCII, so a word tries that range before the long list of whitespace.
    assert WORD_PATTERN.startswith("[!-~[")
