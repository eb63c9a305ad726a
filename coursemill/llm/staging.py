"""Tables written to the cluster's shared folder, to cut lineage and read a result more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from coursemill.session import work_root


def staged(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The files outlive lost executors, so no later stage recomputes what led to them.  They stay
    until the checkpoint folder is cleared, because the returned frame is read lazily.  Pass ``group_rows`` for
    rows of several megabytes: Parquet looks at the size of a row group only after 100 rows, and a task holds
    one whole group when it writes or reads.
    """
    return staged_with_path(df, name, group_rows)[0]


def staged_with_path(df: DataFrame, name: str, group_rows: int | None = None) -> tuple[DataFrame, str]:
    """Like ``staged``, with the new folder's path for a job that removes it once it is replaced."""
    spark: SparkSession = df.sparkSession
    path = f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.options(**({"parquet.block.row.count.limit": group_rows} if group_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path), path
