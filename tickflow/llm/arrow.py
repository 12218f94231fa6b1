"""Arrow-batch mapping shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 512


def map_rows(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Map ``df`` through the function that ``make`` returns, a few hundred rows at a time.

    ``make`` runs once per task, so lookup tables are built once.  Small
    slices keep the Python objects of one slice, not of a whole Arrow batch,
    in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                yield work(batch.slice(start, ROWS))

    return df.mapInArrow(run, schema)
