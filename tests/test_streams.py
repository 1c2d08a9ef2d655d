"""Streams over files that arrive in parts: restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime
import sys
import tempfile
from collections import Counter

from pyspark import cloudpickle

from lumbung.labeling.model import StandInLabeller, stand_in_label_list
from lumbung.streaming import load_totals as LT
from lumbung.streaming import streams as S

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EVENTS = "source_event_id bigint, raw_value string, channel string"
RECEIPTS = (
    "receipt_id bigint, run_id bigint, batch_index int, attempt int, sink_type string, status_code int, "
    "rows_sent int, failed_ids array<string>, error_message string, sent_at timestamp"
)


class CountingLabeller(StandInLabeller):
    """The stand-in rule, counting each value it is asked for in a file under ``log``."""

    def __init__(self, log):
        super().__init__()
        self.log = log

    def complete(self, request):
        with open(self.log, "a", encoding="utf-8") as out:
            for value in request["raw_values"]:
                out.write(value + "\n")
        return super().complete(request)


def folders():
    base = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    return base, f"{base}/input", f"{base}/sink", f"{base}/checkpoint", f"{base}/dictionary"


def add_part(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_record_etl_stream_restarts_without_loss_or_repeats(spark):
    base, source, sink, checkpoint, dictionary = folders()
    part1 = [(1, " kopi ", "web"), (2, "Jasa Survei dan Pemetaan", "api"), (3, None, "web"), (4, "kopi", "web")]
    part2 = [(5, "kopi", "api"), (6, "teh hijau", "web"), (6, "teh hijau", "web"), (7, "  ", "api")]
    add_part(spark, source, part1, EVENTS, "p1")
    log = f"{base}/asked.txt"
    labeller = CountingLabeller(log)
    S.run_to_end(S.start_record_etl(S.table_stream(spark, f"{source}/p1"), sink, checkpoint, dictionary,
                                    labeller=labeller))
    # The same query resumes from its checkpoint: the first part is not processed again.
    add_part(spark, source, part2, EVENTS, "p2")
    stream = S.table_stream(spark, f"{source}/p1").schema
    resumed = spark.readStream.schema(stream).parquet(f"{source}/*")
    S.run_to_end(S.start_record_etl(resumed, sink, checkpoint, dictionary, labeller=labeller))
    got = Counter((r["source_event_id"], r["raw_value"], tuple(r["labels"]))
                  for r in spark.read.parquet(sink).collect())
    want = Counter()
    for i, v, _ in part1 + part2:
        key = v.strip() if v else ""
        if key:
            want[(str(i), key, tuple(stand_in_label_list(key)))] += 1
    assert got == want
    asked = Counter(open(log, encoding="utf-8").read().split("\n")[:-1])
    assert asked == Counter({"kopi": 1, "Jasa Survei dan Pemetaan": 1, "teh hijau": 1})


def test_load_totals_stream_replaces_batch_outcomes_and_counts_receipts_once(spark):
    base, source, sink, checkpoint, _ = folders()
    t = datetime.datetime(2024, 1, 1)
    first = [
        (1, 10, 1, 1, "httpapi", None, 10, [], "timeout", t),
        (2, 10, 2, 1, "http", 200, 10, ["a", "a", "b"], None, t),
        (2, 10, 2, 1, "http", 200, 10, ["a", "a", "b"], None, t),
    ]
    second = [
        (3, 10, 1, 2, "http", 200, 10, [], None, t),
        (1, 10, 1, 1, "httpapi", None, 10, [], "timeout", t),
        (4, 11, 1, 1, "jsonl", 200, 4, ["batch"], None, t),
    ]
    add_part(spark, source, first, RECEIPTS, "p1")
    schema = spark.read.parquet(f"{source}/p1").schema
    S.run_to_end(LT.start_load_totals(spark.readStream.schema(schema).parquet(f"{source}/*"), sink, checkpoint))
    add_part(spark, source, second, RECEIPTS, "p2")
    S.run_to_end(LT.start_load_totals(spark.readStream.schema(schema).parquet(f"{source}/*"), sink, checkpoint))
    got = {r["run_id"]: tuple(r)[1:] for r in LT.current_totals(spark.read.parquet(sink)).collect()}
    # run 10: batch 1 loaded at attempt 2 (0 failed), batch 2 failed 2 distinct ids; 3 receipts.
    assert got == {10: ("http", 20, 18, 2, 1, 3), 11: ("jsonl", 4, 0, 4, 1, 1)}
