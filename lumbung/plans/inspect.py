"""Jobs that read, check and prepare source columns before any labelling run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions.json_values import row_json
from lumbung.labeling.requests import build_requests
from lumbung.operators import columns as C
from lumbung.operators import values as V
from lumbung.sinks.http import load_batches, normalize_columns
from lumbung.sources import tables as S

# Tables of the labelling job family, in report order.
JOB_TABLES = [
    "event_staging",
    "tender_packages",
    "model_replies",
    "load_receipts",
    "label_dictionary",
    "column_specs",
    "agency_export",
]
PACKAGE_TEXT_TARGETS = ["package_name", "supplier_name", "status", "note"]


def query_packages(
    spark,
    root: str,
    query: str = "SELECT package_id, package_name, status FROM tender_packages WHERE fiscal_year = 2025",
) -> DataFrame:
    """Run one read-only SQL query over the registered tables."""
    S.register_tables(spark, root, ["tender_packages"])
    return S.source_query(spark, query)


def scan_staged_events(spark, root: str) -> DataFrame:
    """Named staged-event columns ranked in ascending received_at (nulls last)."""
    events = S.read_table(spark, root, "event_staging")
    return S.source_table(events, ["source_event_id", "raw_value", "received_at"], "received_at")


def extract_records(spark, root: str) -> DataFrame:
    """(id, value) records of the staged events as stripped text, ranked by the uncast id."""
    events = S.read_table(spark, root, "event_staging")
    return S.source_records(events, "source_event_id", "raw_value", rank_col="record_rank")


def first_packages(spark, root: str, n: int = 10) -> DataFrame:
    """The first n packages in package_id order, numbered 1..n."""
    packages = S.read_table(spark, root, "tender_packages")
    out = S.limit_rows(packages, n, ["package_id"])
    return out.withColumn("row_rank", F.col("row_rank").cast("int"))


def project_package_columns(spark, root: str) -> DataFrame:
    packages = S.read_table(spark, root, "tender_packages")
    return C.project_columns(packages, ["package_id", "note"], ["package_name", "status"], "package_id")


def package_lookup_keys(spark, root: str) -> DataFrame:
    packages = S.read_table(spark, root, "tender_packages")
    return V.filter_text_values(packages, ["package_name", "supplier_name", "status"], "package_id")


def normalized_agencies(spark, root: str) -> DataFrame:
    return normalize_columns(S.read_table(spark, root, "agency_export"))


def profile_job_tables(spark, root: str) -> DataFrame:
    """Text and UUID profile of every column of the job's tables."""
    frames = [C.profile_columns(S.read_table(spark, root, t), t) for t in JOB_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def id_columns(spark, root: str, preferred: str = "source_event_id") -> DataFrame:
    rows = [(t, C.resolve_id_column(S.read_table(spark, root, t), t, preferred)) for t in JOB_TABLES]
    return spark.createDataFrame(rows, "table_name string, id_column string")


def value_columns(spark, root: str, preferred: str = "raw_value") -> DataFrame:
    rows = []
    for t in JOB_TABLES:
        df = S.read_table(spark, root, t)
        chosen, warning = C.resolve_value_column(df, t, C.resolve_id_column(df, t), preferred)
        rows.append((t, chosen, warning))
    return spark.createDataFrame(rows, "table_name string, value_column string, warning boolean")


def suggested_columns(spark, root: str) -> DataFrame:
    frames = []
    for t in ("event_staging", "tender_packages"):
        df = S.read_table(spark, root, t)
        frames.append(C.suggest_columns(df, t, C.resolve_id_column(df, t)))
    return frames[0].unionByName(frames[1])


def check_column_specs(spark, root: str) -> DataFrame:
    specs = S.read_table(spark, root, "column_specs")
    tables = {t: S.read_table(spark, root, t) for t in ("tender_packages", "event_staging", "agency_export")}
    return C.validate_target_columns(specs, tables)


def package_distinct_values(spark, root: str) -> DataFrame:
    packages = S.read_table(spark, root, "tender_packages")
    return V.distinct_text_values(packages, ["package_name", "supplier_name", "status", "budget"])


def package_cast_values(spark, root: str) -> DataFrame:
    packages = S.read_table(spark, root, "tender_packages")
    return V.distinct_cast_values(packages, ["package_name", "status", "fiscal_year", "budget"])


def package_batches(spark, root: str, batch_size: int = 100) -> DataFrame:
    packages = S.read_table(spark, root, "tender_packages")
    keys = V.distinct_keys(packages, ["package_name", "supplier_name", "status"]).select("column_name", "raw_value")
    return V.assign_batches(keys, V.check_batch_size(batch_size))


def package_requests(spark, root: str, batch_size: int = 100) -> DataFrame:
    """One model request per batch of package names (with hint) and statuses (no hint)."""
    packages = S.read_table(spark, root, "tender_packages")
    hints = {"package_name": "Nama paket pekerjaan", "status": None}
    keys = V.distinct_keys(packages, list(hints)).select("column_name", "raw_value")
    batches = V.batch_requests(V.assign_batches(keys, V.check_batch_size(batch_size)), hints)
    return build_requests(batches).select("column_name", "batch_index", "raw_values", "payload", "prompt")


def _targets(spark, root: str) -> list[tuple[str, DataFrame, list[str]]]:
    return [
        ("tender_packages", S.read_table(spark, root, "tender_packages"), PACKAGE_TEXT_TARGETS),
        ("event_staging", S.read_table(spark, root, "event_staging"), ["raw_value"]),
    ]


def estimated_distinct_values(spark, root: str) -> DataFrame:
    parts = [
        V.approx_distinct_values(df, cols).select(F.lit(t).alias("table_name"), "column_name", "approx_distinct")
        for t, df, cols in reversed(_targets(spark, root))
    ]
    return parts[0].unionByName(parts[1])


def frequent_staged_values(spark, root: str, min_share: float = 0.01) -> DataFrame:
    """Staged keys holding at least ``min_share`` of the keyed rows, with their counts and shares."""
    events = S.read_table(spark, root, "event_staging")
    keys = V.column_keys(events, ["raw_value"]).select("raw_value")
    hot = V.hot_keys(keys, min_share)
    return hot.select("raw_value", F.col("rows").cast("double").alias("approx_rows"), "share")


def call_plan(spark, root: str, batch_size: int = 100) -> DataFrame:
    """Per target: distinct values, batches and completion bounds under both retry policies."""
    V.check_batch_size(batch_size)
    parts = []
    for t, df, cols in _targets(spark, root):
        counts = (
            V.distinct_keys(df, cols).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
        )
        names = spark.createDataFrame([(c,) for c in cols], "column_name string")
        per = names.join(counts, "column_name", "left").select(
            F.lit(t).alias("table_name"),
            "column_name",
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        )
        parts.append(per)
    out = parts[0].unionByName(parts[1])
    batches = F.ceil(F.col("distinct_values") / F.lit(batch_size)).cast("bigint")
    return out.select(
        "table_name",
        "column_name",
        "distinct_values",
        batches.alias("batches"),
        batches.alias("min_completions"),
        (batches * 8).alias("max_completions_fail_fast"),
        (batches * 2).alias("max_completions_best_effort"),
    )


def staged_load_batches(spark, root: str, batch_size: int = 10) -> DataFrame:
    """Staged records in id order cut into load batches, each with a content-derived key."""
    events = S.read_table(spark, root, "event_staging")
    records = S.source_records(events, "source_event_id", "raw_value", keep_order_key=True)
    batched = load_batches(records, ["_order_id", "raw_value"], batch_size)
    keys = batched.groupBy("batch_index").agg(
        F.sha2(
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("load_rank", "source_event_id", "raw_value"))),
                    lambda r: F.to_json(F.struct(r["source_event_id"], r["raw_value"])),
                ),
                "\n",
            ),
            256,
        ).alias("batch_key")
    )
    return batched.join(keys, "batch_index").select("load_rank", "source_event_id", "batch_index", "batch_key")


def package_row_json(spark, root: str) -> DataFrame:
    packages = S.read_table(spark, root, "tender_packages")
    return packages.select("package_id", row_json(packages).alias("row_json"))
