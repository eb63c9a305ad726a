"""Samples of a stated size for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, most: int, seed: int = 0) -> DataFrame:
    """About ``most`` rows and never more, chosen by a hash of ``key``; all rows if there are fewer."""
    share = most / max(1, rows.select(key).count())
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2.0**53
    return rows.filter(place < share).limit(most)


def fold(key: str, folds: int):
    """Number of the fold that a row belongs to: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds
