"""Feeding document texts to Python functions in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 16 << 20


def slices(batches: Iterable[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``most`` bytes (one row at least).

    Arrow batches are cut by row count; with very long texts among the rows
    that alone would not bound the Python objects made from one batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, batch.num_rows * most // max(batch.get_total_buffer_size(), 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict | None]],
               schema: StructType | str, most: int = SLICE_BYTES) -> DataFrame:
    """Apply a function to slices of ``df``'s rows and return its columns.

    ``make`` runs once per task and returns the function, so that models and
    caches are set up once; the function maps a slice to a dict of equally
    long columns, or None for no rows.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for piece in slices(batches, most):
            columns = function(piece)
            if columns is not None:
                yield pa.RecordBatch.from_arrays(
                    [as_arrow(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def as_arrow(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, kind)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes, NULL as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
