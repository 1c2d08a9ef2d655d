"""Column profiling, choice and checks against plain-Python versions of the same rules."""

from __future__ import annotations

import re

import pytest

from lumbung.functions.text import WHITESPACE
from lumbung.operators.columns import (
    ID_NAMES,
    SUGGEST_WORDS,
    VALUE_NAMES,
    profile_columns,
    project_columns,
    resolve_id_column,
    resolve_value_column,
    suggest_columns,
    validate_target_columns,
)
from lumbung.sources.tables import MissingColumnsError

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[1-5][0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}")

SCHEMA = (
    "blank string, padded string, ids string, wrong_version string, wrong_variant string, "
    "amount int, tags array<string>, place struct<city:string>"
)

# Values made up for the test: blanks of every kind, ideographic padding, UUIDs padded and upper-cased,
# UUID look-alikes with a bad version or variant digit, nulls and repeated rows.
ROWS = [
    ("  ", "　Jalan Raya ", " 123e4567-e89b-12d3-a456-426614174000\n", "123E4567-E89B-62D3-A456-426614174000",
     "123e4567-e89b-12d3-c456-426614174000", 1, ["x"], {"city": "Pado"}),
    ("\t ", None, "not an id", "", None, None, None, None),
    (None, " ", "ABCDEF01-2345-4678-9ABC-DEF012345678", None, "x", 3, [], {"city": None}),
    (None, " ", "ABCDEF01-2345-4678-9ABC-DEF012345678", None, "x", 3, [], {"city": None}),
]


def brute_profile(rows, schema_names, string_names):
    out = {}
    for i, name in enumerate(schema_names):
        values = [r[i] for r in rows] if name in string_names else []
        texts = [v.strip(WHITESPACE) for v in values if isinstance(v, str)]
        out[name] = (i + 1, any(t != "" for t in texts), any(UUID.fullmatch(t) for t in texts))
    return out


@pytest.fixture(scope="module")
def odd_table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_profile_matches_plain_rules(spark, odd_table):
    names = odd_table.columns
    strings = {f.name for f in odd_table.schema.fields if f.dataType.simpleString() == "string"}
    expected = brute_profile(ROWS, names, strings)
    got = {
        r["column_name"]: (r["position"], r["has_text"], r["has_uuid"])
        for r in profile_columns(odd_table, "t").collect()
    }
    assert got == expected
    assert got["ids"][2] and not got["wrong_version"][2] and not got["wrong_variant"][2]
    assert not got["blank"][1] and got["padded"][1]


def test_profile_of_empty_table_is_all_false(spark, odd_table):
    empty = odd_table.limit(0)
    got = profile_columns(empty, "t").collect()
    assert len(got) == len(odd_table.columns)
    assert not any(r["has_text"] or r["has_uuid"] for r in got)


def brute_id_column(columns, uuid_columns, preferred):
    if preferred in columns:
        return preferred
    for name in ID_NAMES:
        hits = [c for c in columns if c.lower() == name]
        if hits:
            return hits[-1]
    for c in columns:
        if c.lower().endswith("_id"):
            return c
    for c in columns:
        if c in uuid_columns:
            return c
    return columns[0]


@pytest.mark.parametrize(
    "columns,preferred",
    [
        (["note", "Event_ID", "id"], "source_event_id"),
        (["note", "agency_id", "ref"], "source_event_id"),
        (["note", "ref", "key"], "ref"),
        (["note", "ref", "key"], None),
        (["ID", "id", "uuid"], None),
    ],
)
def test_id_column_rule_chain(spark, columns, preferred):
    ref = "123e4567-e89b-12d3-a456-426614174000"
    df = spark.createDataFrame([("a", ref, "k")], ", ".join(f"`{c}` string" for c in columns))
    uuid_columns = {columns[1]}
    assert resolve_id_column(df, "t", preferred) == brute_id_column(columns, uuid_columns, preferred)


def test_id_column_falls_back_to_uuid_content_then_first(spark):
    df = spark.createDataFrame([("a", " 123e4567-e89b-12d3-a456-426614174000 ")], "note string, ref string")
    assert resolve_id_column(df, "t", None) == "ref"
    plain = spark.createDataFrame([("a", "b")], "note string, ref string")
    assert resolve_id_column(plain, "t", None) == "note"


def test_value_column_rule_chain(spark):
    df = spark.createDataFrame([(1, 7, "a", " b ")], "row_key long, Value int, other string, Note string")
    # A known name wins over text content, ignoring case and type; a non-text choice is flagged.
    assert resolve_value_column(df, "t", "row_key", preferred=None) == ("Value", True)
    assert resolve_value_column(df, "t", "row_key", preferred="other") == ("other", False)
    unnamed = spark.createDataFrame([(1, "  ", "x")], "row_key long, blank string, words string")
    assert resolve_value_column(unnamed, "t", "row_key", preferred=None) == ("words", False)
    nothing = spark.createDataFrame([(1, " ")], "row_key long, blank string")
    with pytest.raises(ValueError):
        resolve_value_column(nothing, "t", "row_key", preferred=None)


def test_value_names_are_checked_in_preference_order(spark):
    columns = list(reversed(VALUE_NAMES))
    df = spark.createDataFrame([tuple("v" for _ in columns)], ", ".join(f"{c} string" for c in columns))
    assert resolve_value_column(df, "t", "x", preferred=None)[0] == VALUE_NAMES[0]


def test_suggestions_put_keyword_columns_first(spark):
    schema = "event_id string, comments string, status_code string, empty string, package_title string, misc string"
    df = spark.createDataFrame([("e1", "c", "s", " ", "p", "m")], schema)
    got = [(r["rank"], r["column_name"]) for r in suggest_columns(df, "t", "event_id").collect()]
    names = df.columns
    keyword = [c for c in names if any(w in c.lower() for w in SUGGEST_WORDS) and c != "empty"]
    other = [c for c in names if c not in keyword and c not in ("event_id", "empty")]
    assert got == list(enumerate((keyword + other)[:3], start=1))


def test_project_columns_order_and_missing_names(spark, odd_table):
    out = project_columns(odd_table, ["amount", "blank"], ["padded", "blank", "ids"], "tags")
    assert out.columns == ["amount", "blank", "padded", "ids"]
    assert out.count() == len(ROWS)
    with pytest.raises(MissingColumnsError) as err:
        project_columns(odd_table, ["zeta", "amount"], ["Blank", "alpha"], "nope")
    assert err.value.missing == ["Blank", "alpha", "nope", "zeta"]


def test_target_checks_give_the_first_problem(spark, odd_table):
    specs = spark.createDataFrame(
        [
            (1, "t", "padded", "  a hint ", True),
            (2, "t", " PADDED ", None, True),
            (3, "t", "　", None, True),
            (4, "u", "padded", None, True),
            (5, "t", "Amount", None, True),
            (6, "t", "tags", None, True),
            (7, "t", "ids", None, False),
        ],
        "spec_id long, source_table string, column_name string, hint string, enabled boolean",
    )
    got = {r["spec_id"]: (r["target_name"], r["hint"], r["problem"]) for r in
           validate_target_columns(specs, {"t": odd_table}).collect()}
    assert got == {
        1: ("padded", "a hint", None),
        2: ("PADDED", None, "duplicate_name"),
        3: ("", None, "blank_name"),
        4: ("padded", None, "unknown_table"),
        5: ("Amount", None, "missing_column"),
        6: ("tags", None, "not_text"),
    }
