"""Row-wise Python work on whole texts, a bounded slice of an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_ROWS = 256


class BoundedMemo(dict):
    """A memo of ``compute`` for at most ``size`` keys; when it is full, those not asked for lately go.

    A worker's memory stays bounded whatever the corpus; frequent keys return at once.
    """

    def __init__(self, compute: Callable, size: int = 600_000):
        super().__init__()
        self.compute, self.half, self.older = compute, size // 2, {}

    def __missing__(self, key):
        value = self.older[key] if key in self.older else self.compute(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def map_texts(documents: DataFrame, make: Callable[[], Callable[[str], tuple]], added: T.StructType,
              keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every document and, computed from its whole text, the columns ``added``.

    ``make`` is called once a task and returns the function of one text (a NULL text
    is passed as the empty string). No shuffle takes place.
    """
    source = documents.select(*keep, F.coalesce(F.col("text"), F.lit("")).alias("whole_text"))
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text, arrow = make(), to_arrow_schema(schema)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows = [of_text(text) for text in part.column(part.num_columns - 1).to_pylist()]
                columns = [part.column(i) for i in range(part.num_columns - 1)]
                columns += [pa.array(values, arrow.field(len(keep) + i).type)
                            for i, values in enumerate(zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(
                    [pa.field(f.name, c.type) for f, c in zip(arrow, columns, strict=True)]))

    return source.mapInArrow(run, schema)
