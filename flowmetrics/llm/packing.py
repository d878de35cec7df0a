"""Rows that carry many hashes at once, grouped by hash range.

One row per range and batch of texts replaces a row per word, which keeps
shuffles small and leaves the per-word work to numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

_TYPES = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "string": pa.string()}


def record(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a batch with the columns of a DDL string such as ``part int, hashes binary``."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.record_batch([pa.array(list(c), _TYPES[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def by_range(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each of ``parts`` hash ranges that has hashes, with their positions in order."""
    part = ((hashes >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int32)
    order = np.argsort(part.astype(np.uint16) if parts <= 65536 else part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
        yield int(part[own[0]]), own


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Consecutive rows with the same first column, from a partition sorted by it."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, group in groupby(rows, key=lambda row: row[0]):
        yield key, list(group)


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.append(0, np.flatnonzero(np.diff(values)) + 1) if len(values) else np.zeros(0, np.int64)
