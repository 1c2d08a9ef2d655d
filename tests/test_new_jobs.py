"""Jobs over planned and labelled packages against DuckDB or plain rules."""

from __future__ import annotations

import json

import duckdb
import pytest

from lumbung.labeling.model import stand_in_label_list
from lumbung.plans.enrich import enrich_planned_packages
from lumbung.plans.records import resolved_column_records
from lumbung.plans.stored import budget_per_label


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_planned_column_has_its_own_labels(spark, tables_dir, folder, capsys):
    rows = enrich_planned_packages(spark, f"{tables_dir}/{folder}").collect()
    assert f"{len(rows)} source rows, {len(rows)} output rows" in capsys.readouterr().out
    for r in rows:
        for name in ("package_name", "status", "procurement_method"):
            key = (r[name] or "").strip()
            assert json.loads(r[f"{name}_categorized"]) == (stand_in_label_list(key) if key else [])


def test_records_of_chosen_columns(spark, tables_dir):
    rows = resolved_column_records(spark, f"{tables_dir}/sf0.01").collect()
    assert rows and all(len(r.source_event_id) == 36 and r.labels == stand_in_label_list(r.raw_value) for r in rows)


def test_budget_counts_each_package_under_each_label(spark, tables_dir):
    folder = f"{tables_dir}/sf0.01"
    packages = duckdb.sql(f"select package_name, fiscal_year, budget, agency_id from '{folder}/tender_packages.parquet'").fetchall()
    entries = duckdb.sql(f"select raw_value, labels from '{folder}/label_dictionary.parquet' where column_name = 'package_name' order by labelled_at, batch_index, entry_id").fetchall()
    labels, expected = dict(entries), {}
    for name, year, budget, agency in packages:
        for label in {x.strip() for x in labels.get((name or "").strip(), ()) if x and x.strip()} or {None}:
            row = expected.setdefault((year, label), [0, None, set()])
            row[0] += 1
            row[1] = row[1] if budget is None else budget + (row[1] or 0)
            row[2] |= {agency} - {None}
    got = {(r.fiscal_year, r.label): (r.packages, r.total_budget, r.agencies) for r in budget_per_label(spark, folder).collect()}
    assert got == {k: (n, total, len(ids)) for k, (n, total, ids) in expected.items()}
