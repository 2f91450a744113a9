"""Run a function over the texts of a DataFrame in Arrow batches, and bound what is drawn from it for fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts handed to the function at once; bounds what one call holds.
ROWS = 512


def with_columns(
    df: DataFrame,
    start: Callable[[], Callable[[list], list[list]]],
    fields: list[T.StructField],
    text: str = "text",
    keep: list[str] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Add the columns ``fields``, computed from the column ``text``.

    ``start`` runs once per task and returns a function from a list of texts
    (None for null) to one list of values per new column. ``as_bytes`` hands
    the texts over as UTF-8. The columns named in ``keep`` (default: all)
    pass through unchanged; one that shares its name, in any case, with a new
    column is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    read = kept if text in kept else [*kept, text]
    chosen = df.select([df[c].cast("string").alias(c) if c == text else df[c] for c in read])
    schema = T.StructType([chosen.schema[c] for c in kept] + fields)
    n_kept, at = len(kept), read.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        types = to_arrow_schema(schema)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                texts = part.column(at)
                texts = (texts.cast(pa.binary()) if as_bytes else texts).to_pylist()
                values = [pa.array(v, f.type) for v, f in zip(work(texts), list(types)[n_kept:])]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(n_kept)] + values, names=types.names)

    return chosen.mapInArrow(run, schema)


def bounded(drawn: DataFrame, most: int) -> DataFrame:
    """The distinct rows of a fitting sample, and of more than ``most`` the first in order of their columns.

    The driver can hold the result however often a row is repeated.
    """
    return drawn.distinct().orderBy(*drawn.columns).limit(most)
