"""Range index of a value among ascending split points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_index(value: Column | str, bounds: Column | str,
                empty_first: bool = False) -> Column:
    """Number of split points ``<= value``.

    With ascending bounds ``b[0..m-1]`` a value below ``b[0]`` gets 0, a
    value equal to a split point goes to the upper range, and a value at or
    above ``b[m-1]`` gets ``m``; repeated split points leave empty ranges.
    With no split points the index is -1, and a null value gets null.  When
    both hold, ``empty_first`` decides: -1 if true, null otherwise.
    """
    v = F.col(value) if isinstance(value, str) else value
    b = F.col(bounds) if isinstance(bounds, str) else bounds
    counted = F.size(F.filter(b, lambda x: x <= v))
    empty = F.coalesce(F.size(b), F.lit(0)) == 0
    if empty_first:
        return (F.when(empty, F.lit(-1)).when(v.isNull(), F.lit(None))
                .otherwise(counted)).cast("int")
    return (F.when(v.isNull(), F.lit(None)).when(empty, F.lit(-1))
            .otherwise(counted)).cast("int")
