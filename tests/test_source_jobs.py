"""Queries, value estimates, model requests and plain exports against the tables read by DuckDB."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from lumbung.plans import inspect
from lumbung.plans.export import export_rows
from lumbung.sources.tables import MissingColumnsError, NotAQueryError, read_table, source_query


def keys(folder: str, table: str, column: str) -> set[str]:
    """Distinct values of a text column without outer whitespace, blanks left out."""
    found = duckdb.sql(f"select distinct {column} from '{folder}/{table}.parquet' where {column} is not null").fetchall()
    return {value.strip() for (value,) in found} - {""}


def test_query_returns_its_rows_and_refuses_other_statements(spark, tables_dir):
    folder = f"{tables_dir}/sf0.01"
    expected = duckdb.sql(f"select package_id, package_name, status from '{folder}/tender_packages.parquet' where fiscal_year = 2025").fetchall()
    got = inspect.query_packages(spark, folder)
    assert got.columns == ["package_id", "package_name", "status"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    for text in ("", " ; ", "drop view tender_packages", "select 1; select 2"):
        with pytest.raises(NotAQueryError):
            source_query(spark, text)


def test_estimates_are_near_the_distinct_values(spark, tables_dir):
    folder = f"{tables_dir}/sf0.01"
    rows = inspect.estimated_distinct_values(spark, folder).collect()
    assert len(rows) == 5
    for r in rows:
        exact = len(keys(folder, r.table_name, r.column_name))
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_requests_hold_the_sorted_values_of_their_batch(spark, tables_dir, name):
    folder = f"{tables_dir}/{name}"
    expected = {}
    for column in ("package_name", "status"):
        values = sorted(keys(folder, "tender_packages", column))
        expected |= {(column, i // 100 + 1): values[i : i + 100] for i in range(0, len(values), 100)}
    rows = inspect.package_requests(spark, folder).collect()
    assert {(r.column_name, r.batch_index): r.raw_values for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        payload = json.loads(r.payload)
        hint = "Nama paket pekerjaan" if r.column_name == "package_name" else None
        assert (payload["column_name"], payload["column_hint"], payload["raw_values"]) == (r.column_name, hint, r.raw_values)
        assert r.prompt.endswith(r.payload)


def test_export_writes_chosen_columns_or_nothing(spark, tables_dir, tmp_path):
    packages = read_table(spark, f"{tables_dir}/sf0.01", "tender_packages")
    path = str(tmp_path / "rows")
    with pytest.raises(MissingColumnsError):
        export_rows(packages, ["package_id", "absent"], path=path)
    assert not os.path.exists(path)
    totals = export_rows(packages, ["package_id", "status"], path=path)
    lines = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert totals == {"total_records": len(lines), "loaded_records": len(lines), "failed_records": 0}
    assert sorted(map(repr, lines)) == sorted(repr(r.asDict()) for r in packages.select("package_id", "status").collect())
