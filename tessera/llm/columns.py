"""Add columns that are computed from whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def add_columns(df: DataFrame, new: str, compute: Callable[..., Sequence[pa.Array]], inputs: Sequence[str] = ("text",)) -> DataFrame:
    """``df`` with the columns that ``compute`` makes of each batch of the columns ``inputs``.

    new: names and types of the added columns. Columns of ``df`` with such a name are replaced.
    Rows stay in their partition; nothing is shuffled.
    """
    added = StructType.fromDDL(new)
    taken = {x.lower() for x in added.names}
    kept = [x for x in df.columns if x.lower() not in taken]
    schema = StructType([*df.select([df[x] for x in kept]).schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            made = compute(*(columns[x] for x in inputs))
            yield pa.RecordBatch.from_arrays([*(columns[x] for x in kept), *made], names=schema.names)

    return df.mapInArrow(run, schema)
