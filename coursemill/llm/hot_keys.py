"""Joins on keys of which one may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def joined_by_key(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join ``rows`` with the one row that ``groups`` has for their ``key``.

    ``size`` is the column of ``groups`` that counts the rows of each key.  Keys with over a thousandth of
    all rows are broadcast, so that their rows stay where they are; there are fewer than a thousand of them.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    common = F.broadcast(groups.filter(F.col(size) * SHARE > total))
    rest = rows.join(common, key, "left_anti").join(groups.filter(F.col(size) * SHARE <= total), key)
    return rows.join(common, key).unionByName(rest)
