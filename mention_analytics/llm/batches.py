"""Apply a per-text Python function to a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Rows held as Python objects at a time.
ROWS = 512


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def map_texts(docs: DataFrame, fields: str, build: Callable[[], Callable], text: str = "text") -> DataFrame:
    """Add the columns declared in ``fields`` (a DDL string), computed from column ``text``.

    ``build()`` runs once per task and returns a function from a list of texts (or ``None``) to a tuple
    of values for each.
    Columns of ``docs`` with a name in ``fields`` are replaced; ``text`` itself is not returned.
    """
    added = StructType.fromDDL(fields)
    types = [to_arrow_type(f.dataType) for f in added]
    kept = [c for c in docs.columns if c != text and c not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for part in _parts(batches):
            values = zip(*compute(part.column(text).to_pylist()))
            columns = [pa.array(v, t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns], [*kept, *added.names])

    schema = StructType([docs.schema[c] for c in kept] + added.fields)
    return docs.select(*kept, text).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, build: Callable[[], Callable], text: str = "text") -> DataFrame:
    """Keep the rows for whose ``text`` the function made by ``build()`` returns true, unchanged."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = build()
        for part in _parts(batches):
            yield part.filter(pa.array([bool(keep(t)) for t in part.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
