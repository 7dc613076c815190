"""Joins of a large table with rows whose number is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Narrow rows that may be broadcast; some 30 MB as a hash table. More rows join by a shuffle.
BROADCAST_ROWS = 250_000


def join_small(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join by broadcasting ``small`` if it has few rows, else by a shuffle. ``small`` must be cheap to count."""
    return large.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, keys, how)


def without(docs: DataFrame, dropped: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in ``dropped``; rows without an id stay."""
    return join_small(docs, dropped.select(doc_id), [doc_id], "left_anti")


def join_counted(large: DataFrame, keyed: DataFrame, key: str, rows: str = "n") -> DataFrame:
    """Join with a table that has one row per key and says how many rows of ``large`` the key has.

    Frequent keys, of which there can't be many, are broadcast, so their rows stay where they are. Only the
    rows of rare keys are shuffled, and none of those keys is large. Both tables are read twice.
    """
    total = keyed.agg(F.sum(rows)).first()[0] or 0
    frequent = F.col(rows) * BROADCAST_ROWS >= total
    hot = F.broadcast(keyed.filter(frequent).drop(rows))
    if total <= BROADCAST_ROWS:
        return large.join(hot, key)
    others = keyed.filter(~frequent).drop(rows)
    return large.join(hot, key).unionByName(large.join(hot.select(key), key, "left_anti").join(others, key))
