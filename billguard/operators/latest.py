"""Top row per key.

``row_number() = 1`` over a key window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most one row
per key: a key that holds a large share of the rows does not land whole on one
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    descending: bool = True,
) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    With ``descending`` the greatest values win and nulls rank last (a null
    timestamp is the oldest); otherwise the smallest values win, nulls last.
    """
    sort = [o.desc_nulls_last() if descending else o.asc_nulls_last() for o in order]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*sort)
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
