"""Adding columns that numpy code computes from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_ROWS = 1000


def with_columns(rows: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Add the columns that ``compute`` returns for a batch; ``added`` gives their names and types as DDL.

    Columns of ``rows`` that have one of these names already are replaced, in any letter case.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in rows.schema.fields if f.name.lower() not in {n.lower() for n in new.names}]
    schema = T.StructType([*kept, *new.fields])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PIECE_ROWS):
                piece = batch.slice(first, PIECE_ROWS)
                yield pa.RecordBatch.from_arrays([*piece.columns, *compute(piece)], schema.names)

    return rows.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(add, schema)
