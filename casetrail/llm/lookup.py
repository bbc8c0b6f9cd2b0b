"""Joining rows with what is known about their key when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is joined by broadcast; there are fewer such keys than this number.
COMMON = 1000


def look_up(rows: DataFrame, known: DataFrame, key: list[str], count: str) -> DataFrame:
    """``rows`` with the columns that ``known`` has for their ``key``, null where it has none.

    ``known`` has each key once, and in ``count`` how many rows have it. Rows of
    common keys stay where they are and the others are shuffled by key, so no
    task gets more than its share. Keys aren't null.
    """
    total = known.agg(F.sum(count)).head()[0] or 0
    often = F.col(count) * COMMON > total
    common = F.broadcast(known.where(often).drop(count))
    few = rows.join(common.select(*key), key, "left_anti").join(known.where(~often).drop(count), key, "left")
    return rows.join(common, key).unionByName(few)
