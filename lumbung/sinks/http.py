"""The HTTP dataset sink: rows posted in ordered batches as ``{"rows": [...]}``.

Rows are numbered in the load order with an exact global rank, cut into
batches of ``batch_size`` and encoded to JSON in the JVM. A batch body is
built from at most ``batch_size`` rows, so collecting it is bounded. The
posts run in ``mapInPandas`` tasks through a pluggable transport, each with
a retry loop; the receipts are written once, so a second action never
re-posts. Every request carries a key derived from the body, so a batch
re-sent after a task retry is recognisable by the receiving API
(at-least-once delivery).
"""

from __future__ import annotations

import datetime
import json
import os
import re
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions.json_values import row_json
from lumbung.operators.ranking import global_rank
from lumbung.session import materialize, scratch_path, ship_package
from lumbung.sources.tables import quoted

DEFAULT_PATH = "/api/v1/accounts/{account_uid}/datasets/{dataset_uid}/data"
# One row per attempt to post a batch; ``last`` marks the attempt that decided it.
RECEIPT_SCHEMA = (
    "batch_index bigint, batch_key string, rows_sent int, attempts int, status_code int, loaded boolean, "
    "failed_ids array<string>, failed_rows int, error_message string, sent_at timestamp, last boolean"
)
POSTS_PER_WAVE_AND_TASK = 1000


@dataclass(frozen=True)
class SinkAnswer:
    """What a target says to a batch: its status, and the ids of records that it did not take."""

    status: int
    rejected: tuple[str, ...] = ()


class LoadFailed(RuntimeError):
    """A load batch still raised after all retries."""


def normalize_name(name: str) -> str:
    """API-safe key: lower case, runs outside [a-z0-9] to '_', outer '_' removed, fallbacks."""
    key = re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")
    if not key:
        return "column"
    if key[0].isdigit():
        return f"col_{key}"
    return key


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to API-safe keys; on a collision keep the first position, last value.

    Types and values are unchanged. Normalizing twice equals normalizing once.
    """
    return df.select(*[df[i].alias(k) for k, i in _normalized_sources(df.columns)])


def load_batches(df: DataFrame, order: Sequence[Column | str], batch_size: int = 10) -> DataFrame:
    """Add ``load_rank`` (1-based, in ``order``) and ``batch_index`` = ceil(load_rank / batch_size)."""
    if batch_size < 1:
        raise ValueError("load batch size must be at least 1")
    ranked = global_rank(df, order, rank_col="load_rank")
    return ranked.withColumn("batch_index", F.ceil(F.col("load_rank") / F.lit(batch_size)).cast("bigint"))


def _normalized_sources(names: Sequence[str]) -> list[tuple[str, int]]:
    """(normalized key, position of the column whose value it keeps), in first-position order."""
    keys = [normalize_name(n) for n in names]
    last = {k: i for i, k in enumerate(keys)}
    return [(k, last[k]) for k in dict.fromkeys(keys)]


def payload(df: DataFrame, columns: Sequence[str]) -> Column:
    """A row as the target gets it: a JSON object with normalized keys and delivery-safe values."""
    sources = _normalized_sources(columns)
    return row_json(df, [columns[i] for _, i in sources], names=[k for k, _ in sources])


def batch_bodies(
    batched: DataFrame, columns: Sequence[str] | None = None, unkeyed: Sequence[str] = (), id_column: str | None = None
) -> DataFrame:
    """One request body per batch: (batch_index, row_count, body, batch_key, record_ids).

    ``batched`` holds ``load_rank`` and ``batch_index`` beside the data columns.
    Keys are normalized, values made JSON-safe, rows kept in load order.
    ``batch_key`` follows from the rows without the ``unkeyed`` columns (such as
    the run time), so that a later run sends the same rows under the same key.
    ``record_ids`` are the rows' values of ``id_column`` as text, by which a target rejects
    single records; without it they are null.
    """
    data_cols = [c for c in (columns or batched.columns) if c not in ("load_rank", "batch_index")]
    own_id = quoted(id_column).cast("string") if id_column else F.lit(None).cast("string")
    positional = batched.select(
        "load_rank", "batch_index", own_id.alias("_id"), *[quoted(c).alias(f"_c{i}") for i, c in enumerate(data_cols)]
    )
    sources = _normalized_sources(data_cols)
    line = row_json(positional, [f"_c{i}" for _, i in sources], names=[k for k, _ in sources])
    keyed = row_json(positional, [f"_c{i}" for i, c in enumerate(data_cols) if c not in unkeyed])
    lines = positional.select("load_rank", "batch_index", "_id", line.alias("_line"), F.sha2(keyed, 256).alias("_digest"))
    grouped = lines.groupBy("batch_index").agg(
        F.array_sort(F.collect_list(F.struct("load_rank", "_line", "_digest", "_id"))).alias("_rows")
    )
    body = F.concat(F.lit('{"rows": ['), F.array_join(F.transform("_rows", lambda r: r["_line"]), ", "), F.lit("]}"))
    return grouped.select(
        "batch_index",
        F.array_size("_rows").cast("int").alias("row_count"),
        body.alias("body"),
        F.sha2(F.array_join(F.transform("_rows", lambda r: r["_digest"]), ","), 256).alias("batch_key"),
        (F.transform("_rows", lambda r: r["_id"]) if id_column else F.lit(None).cast("array<string>")).alias("record_ids"),
    )


def rejected_ids(answer: bytes) -> tuple[str, ...]:
    """Ids that a JSON answer lists under ``rejected``; any other answer rejects nothing."""
    try:
        listed = json.loads(answer).get("rejected", [])
    except (ValueError, AttributeError):
        return ()
    return tuple(str(i) for i in listed) if isinstance(listed, list) else ()


def urllib_transport(url: str, headers: dict, body: bytes, timeout: float) -> SinkAnswer:
    """POST with the standard library, raising on HTTP and connection errors."""
    request = urllib.request.Request(url, data=body, headers=headers, method="POST")
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return SinkAnswer(int(response.status), rejected_ids(response.read()))


class AcceptingTransport:
    """Transport that accepts every batch without any network traffic (for dry environments)."""

    def __call__(self, url: str, headers: dict, body: bytes, timeout: float) -> int:
        return 200


def _failed_rows(row, rejected: set[str]) -> int:
    if row.record_ids is None:
        return min(len(rejected), int(row.row_count))
    return sum(i in rejected for i in row.record_ids)


def _poster(url: str, transport, token_env: str | None, timeout: float, max_retries: int, retry_delay: float, abort: bool):
    columns = [c.split()[0] for c in RECEIPT_SCHEMA.split(", ")]

    def attempts(row, headers: dict):
        """Post one batch until it is taken; only a raising or refused batch is tried again, not rejected records."""
        for attempt in range(1, max_retries + 2):
            status, error, rejected = None, None, set()
            at = datetime.datetime.now(datetime.timezone.utc)
            try:
                answer = transport(url, headers, row.body.encode("utf-8"), timeout)
                status = int(getattr(answer, "status", answer))
                if not 200 <= status <= 299:
                    raise urllib.error.HTTPError(url, status, f"HTTP {status}", None, None)
                rejected = set(getattr(answer, "rejected", ()))
            except Exception as exc:  # every raising load is retried alike
                code = getattr(exc, "code", None)
                status = int(code) if isinstance(code, int) else None
                error = f"{type(exc).__name__}: {exc}"
            last = error is None or attempt > max_retries
            yield (
                int(row.batch_index), row.batch_key, int(row.row_count), attempt, status, error is None,
                sorted(rejected), _failed_rows(row, rejected), error, at, last,
            )
            if last:
                return
            time.sleep(max(0.0, retry_delay))

    def run(frames):
        token = os.environ.get(token_env) if token_env else None
        stopped = False
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                if stopped:
                    break
                headers = {"Content-Type": "application/json", "Idempotency-Key": row.batch_key}
                headers |= json.loads(getattr(row, "headers", None) or "{}")
                if token:
                    headers["Authorization"] = f"Bearer {token}"
                out += attempts(row, headers)
                stopped = abort and out[-1][columns.index("error_message")] is not None
            yield pd.DataFrame(out, columns=columns)

    return run


def _in_waves(bodies: DataFrame, size: int) -> Iterator[DataFrame]:
    """The batches in portions of ``size`` consecutive indexes, from one written copy with a folder per portion."""
    spark = bodies.sparkSession
    path = scratch_path(spark, "load")
    waves = bodies.withColumn("wave", F.floor((F.col("batch_index") - 1) / size))
    # A wave may hold most of a load, so many tasks write it, each some stretches of batches.
    stretch = F.floor((F.col("batch_index") - 1) / POSTS_PER_WAVE_AND_TASK)
    waves.repartition("wave", stretch).write.partitionBy("wave").parquet(path)
    written = spark.read.schema(waves.schema).parquet(path)
    for row in written.select("wave").distinct().orderBy("wave").collect():
        yield written.where(F.col("wave") == row["wave"]).drop("wave")


def post_batches(
    bodies: DataFrame,
    base_url: str,
    path: str = DEFAULT_PATH,
    transport=None,
    token_env: str | None = None,
    timeout: float = 30.0,
    max_retries: int = 3,
    retry_delay: float = 2.0,
    concurrency: int | None = None,
    on_error: str = "raise",
    receipt_log: str | None = None,
    wave_batches: int | None = None,
) -> DataFrame:
    """Post every body and return the receipts, one per batch.

    ``concurrency`` tasks post in parallel (default: the shuffle partition
    count), each a contiguous range of batch indexes in ascending order. A
    target that needs strict global order takes ``concurrency=1``, which puts
    every post in one task. A column ``headers`` of ``bodies`` holds further request
    headers as JSON. The bearer token is read from the environment variable
    ``token_env`` on the executor and never enters a DataFrame or an error text.

    ``on_error='raise'`` stops the load when a batch still fails after its retries.
    Batches are posted in waves of ``wave_batches`` (default: 1,000 for each task), and
    no wave starts after one with a failure; within it, the task that met the failure
    posts no further batch. Earlier batches stay loaded. ``'dead_letter'`` posts all
    batches and returns the receipts, so the failed rows can be routed.

    ``receipt_log`` names a shared folder that keeps a receipt of every attempt, saved after each
    wave. A load that starts again with it posts only batches that aren't loaded there under
    the same index and key, and its receipts cover the earlier ones too.
    """
    if on_error not in ("raise", "dead_letter"):
        raise ValueError("on_error must be 'raise' or 'dead_letter'")
    spark = bodies.sparkSession
    ship_package(spark)
    url = base_url.rstrip("/") + path
    run = _poster(url, transport or urllib_transport, token_env, timeout, max_retries, retry_delay, on_error == "raise")
    parallel = concurrency or int(spark.conf.get("spark.sql.shuffle.partitions"))
    log = receipt_log or scratch_path(spark, "receipts")
    # An empty part makes a new log readable.
    spark.createDataFrame([], RECEIPT_SCHEMA).write.mode("ignore").parquet(f"{log}/part=new")

    def logged() -> DataFrame:
        return spark.read.schema(RECEIPT_SCHEMA).parquet(log).drop("part")

    same = ["batch_index", "batch_key"]
    loaded = None
    if receipt_log:
        loaded = materialize(logged().where("loaded").dropDuplicates(same))
        bodies = bodies.join(loaded.select(same), same, "left_anti")
    parts = []
    in_waves = on_error == "raise" or receipt_log
    for wave in _in_waves(bodies, wave_batches or POSTS_PER_WAVE_AND_TASK * parallel) if in_waves else [bodies]:
        ordered = wave.repartitionByRange(parallel, "batch_index").sortWithinPartitions("batch_index")
        parts.append(f"{log}/part={uuid.uuid4().hex}")
        ordered.mapInPandas(run, RECEIPT_SCHEMA).write.parquet(parts[-1])
        if on_error == "raise":
            failed = spark.read.schema(RECEIPT_SCHEMA).parquet(parts[-1]).where("last and not loaded").orderBy("batch_index").first()
            if failed is not None:
                raise LoadFailed(f"load batch {failed['batch_index']} failed: {failed['error_message']}")
    posted = spark.read.schema(RECEIPT_SCHEMA).parquet(*(parts or [f"{log}/part=new"])).where("last")
    return (posted if loaded is None else posted.unionByName(loaded)).drop("last")


def load_totals(receipts: DataFrame) -> DataFrame:
    """One row: total, loaded and failed rows, and failed batches. Rejected records count as failed rows."""
    failed = F.when(F.col("loaded"), F.col("failed_rows")).otherwise(F.col("rows_sent"))

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    return receipts.agg(
        total(F.col("rows_sent")).alias("total_records"),
        total(F.col("rows_sent") - failed).alias("loaded_records"),
        total(failed).alias("failed_records"),
        F.count(F.when(~F.col("loaded"), F.lit(1))).alias("failed_batches"),
    )
