"""Groups many small fixed-width entries by a 64-bit key: packed by key range, so a shuffle moves few, dense rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "bucket int, kind int, entries binary"


def bucket_count(df: DataFrame) -> int:
    """Several buckets for each shuffle partition, so that partitions come out even."""
    return 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def packed(kind: int, keys: np.ndarray, columns: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket of keys, with the columns' values one column after the other."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, starts = np.unique(bucket[order], return_index=True)
    columns = [c[order] for c in columns]
    ends = np.append(starts[1:], len(order))[:len(starts)]  # none without entries
    rows = [b"".join(c[i:j].tobytes() for c in columns) for i, j in zip(starts, ends, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([kind] * len(rows), pa.int32()), pa.array(rows, pa.binary())],
                                      names=["bucket", "kind", "entries"])


def unpacked(table: pa.Table, kind: int, types: list[str]) -> list[np.ndarray]:
    """The columns of all entries of this kind in packed rows."""
    widths = [np.dtype(t).itemsize for t in types]
    parts: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in types]
    for k, row in zip(table.column("kind").to_pylist(), table.column("entries").to_pylist(), strict=True):
        if k == kind:
            n, at = len(row) // sum(widths), 0
            for part, width, t in zip(parts, widths, types, strict=True):
                part.append(np.frombuffer(row, t, n, at))
                at += n * width
    return [np.concatenate(p) for p in parts]


def chunks(bounds: np.ndarray, size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about `size` bytes together, or one text if it is longer."""
    i = 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield i, j
        i = j
