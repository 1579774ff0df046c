"""Embedding vectors as fixed-width bytes that tasks read as one matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of every row, the vector as little-endian doubles.

    ``vector`` is NULL if the column is NULL or empty, is zero, or holds a NULL or
    non-finite component.
    """

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            vectors = []
            for value in table.column(1):
                vector = np.array([np.nan] if value.as_py() is None else value.as_py(), "<f8")
                vectors.append(vector.tobytes() if np.isfinite(vector).all() and vector.any() else None)
            yield pa.RecordBatch.from_arrays([table.column(0), pa.array(vectors, pa.binary())], names=["id", "vector"])

    source = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>"))
    return source.mapInArrow(batches, f"id {dict(source.dtypes)['id']}, vector binary")


def matrix(column: pa.ChunkedArray | pa.Array | list[bytes]) -> np.ndarray:
    """Packed vectors of one length as a matrix with a row for each."""
    values = column if isinstance(column, list) else column.to_pylist()
    return np.frombuffer(b"".join(values), "<f8").reshape(len(values), -1) if values else np.zeros((0, 0))
