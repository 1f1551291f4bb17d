"""Many small numeric records as few Spark rows.

A task groups its records by destination and sends one row per destination
with each field as bytes, which moves billions of records at a few bytes each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(part: np.ndarray, parts: int, fields: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per part that has records: ``part`` and each field's bytes."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    some = np.flatnonzero(np.diff(cuts))
    columns = [pa.array(some, pa.int32())]
    for values in fields.values():
        values = values[order]
        columns.append(pa.array([values[cuts[i]: cuts[i + 1]].tobytes() for i in some], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, ["part", *fields])


def unpacked(table: pa.Table, name: str, kind) -> np.ndarray:
    """All records' values of a field."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
