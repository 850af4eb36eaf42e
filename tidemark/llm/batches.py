"""Arrow batches in and out of Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


CHUNK_CHARACTERS = 2_000_000


def chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Whole texts in lists of a few million characters, which bounds what a task derives at once; null is empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= CHUNK_CHARACTERS:
            yield part
            part, size = [], 0
    yield part


def add_column(df: DataFrame, name: str, kind: T.DataType, source: str,
               make: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with a last column that ``make`` computes from the column ``source``, batch by batch.

    An existing column called ``name`` is replaced.
    """
    df = df.drop(name) if name != source else df
    at = df.columns.index(source)
    schema = T.StructType([*df.schema.fields, T.StructField(name, kind)])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, make(batch.column(at))], names=schema.names)

    return df.mapInArrow(add, schema)
