"""Rows through Arrow batches: the shared way in which operators run Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows and (roughly) bytes of one outgoing batch.
BATCH_ROWS = 5_000
BATCH_BYTES = 16 << 20


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str | StructType
) -> DataFrame:
    """``df`` through ``function``, which turns one partition's rows into rows of ``schema``.

    ``function`` gets tuples in the column order of ``df``. Rows stream through
    in bounded batches, so memory depends on what ``function`` holds alone.
    """
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _tuples(batch))
        held: list[tuple] = []
        size = 0
        for row in function(rows):
            held.append(row)
            size += sum(len(v) for v in row if isinstance(v, (str, bytes, list)))
            if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield _batch(held, arrow)
                held, size = [], 0
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, schema)


def _tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    for at in range(0, batch.num_rows, 500):
        part = batch.slice(at, 500)
        yield from zip(*(column.to_pylist() for column in part.columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema
    )
