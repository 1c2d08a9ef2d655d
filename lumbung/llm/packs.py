"""Typed arrays packed into one row per bucket, for shuffles of very many small values.

A value column (such as shingle hashes) points into an owner table (such as
documents). One Arrow batch becomes at most one row per bucket, so Spark
shuffles a few large binaries instead of one row per value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class Packing:
    """Layout of packed rows: numpy types of the owner columns and of the value columns."""

    def __init__(self, owners: dict[str, str], values: dict[str, str]) -> None:
        self.owners, self.values = owners, values
        self.types = {"owner": "u4", **owners, **values}
        self.schema = "bucket int, " + ", ".join(f"{name} binary" for name in self.types)

    def pack(self, bucket: np.ndarray, owner: np.ndarray, table: dict[str, np.ndarray], values: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        """One row per bucket with the values routed there and only the owners they refer to."""
        order = np.argsort(bucket, kind="stable")
        bucket, owner = bucket[order], owner[order]
        cuts = np.flatnonzero(np.concatenate((np.ones(min(1, len(bucket)), bool), bucket[1:] != bucket[:-1], np.ones(min(1, len(bucket)), bool))))
        rows: dict[str, list] = {name: [] for name in ("bucket", *self.types)}
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            present, index = np.unique(owner[a:b], return_inverse=True)
            rows["bucket"].append(int(bucket[a]))
            rows["owner"].append(index.astype("u4").tobytes())
            for name, kind in self.owners.items():
                rows[name].append(table[name][present].astype(kind).tobytes())
            for name, kind in self.values.items():
                rows[name].append(values[name][order[a:b]].astype(kind).tobytes())
        if rows["bucket"]:
            arrays = [pa.array(rows["bucket"], pa.int32()), *(pa.array(rows[name], pa.binary()) for name in self.types)]
            yield pa.RecordBatch.from_arrays(arrays, list(rows))

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        """All values of a task as flat arrays, owner columns included."""
        parts: dict[str, list] = {name: [np.zeros(0, kind)] for name, kind in self.types.items() if name != "owner"}
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in self.types}
            for row in range(batch.num_rows):
                owner = np.frombuffer(columns["owner"][row], "u4")
                for name, kind in self.owners.items():
                    parts[name].append(np.frombuffer(columns[name][row], kind)[owner])
                for name, kind in self.values.items():
                    parts[name].append(np.frombuffer(columns[name][row], kind))
        return {name: np.concatenate(arrays) for name, arrays in parts.items()}


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def runs(*keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys in sorted arrays, with the total length as last entry."""
    n = len(keys[0])
    new = np.zeros(n + 1, bool)
    new[[0, n]] = True
    for key in keys:
        new[1:n] |= key[1:] != key[:-1]
    return np.flatnonzero(new) if n else np.zeros(1, np.int64)
