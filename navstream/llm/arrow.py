"""Running a generator over the Arrow batches of each partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, object]


def map_columns(df: DataFrame, ddl: str, task: Callable[[Iterable[pa.RecordBatch]], Iterator[Columns]]) -> DataFrame:
    """Apply ``task`` to the batches of each partition; it yields columns by name, typed by ``ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, schema=schema)

    return df.mapInArrow(run, ddl)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The text column of ``batch``, null as empty."""
    return [text or "" for text in batch.column(name).to_pylist()]
