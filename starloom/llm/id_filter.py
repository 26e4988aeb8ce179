"""A fixed-size bit field that tells which rows may belong to a set of ids.

Large rows (texts) that cannot be in the set are spared the shuffle of a join.
The field is a bound on what is broadcast: when a set outgrows it, more rows are
joined than needed, and the join still decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MB.
FILTER_BITS = 1 << 26


def packed_positions(positions: DataFrame, bits: int) -> np.ndarray:
    """The bit field with the given positions set; one bigint column."""
    (name,) = positions.columns
    at = F.col(name)
    words = (
        positions.groupBy(F.shiftright(at, 6).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (at % 64).cast("int"))).alias("bits"))
        .toArrow()
    )
    field = np.zeros(bits // 64, dtype=np.int64)
    field[words["word"].to_numpy()] = words["bits"].to_numpy()
    return field


def test_positions(field: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each position is set."""
    return ((field[at >> 6] >> (at & 63)) & 1).astype(bool)


def filter_place(value: Column) -> Column:
    """The position of a value in the field; null has one too."""
    return F.pmod(F.xxhash64(value), F.lit(FILTER_BITS))


def shared_filter(ids: DataFrame) -> Broadcast:
    """The field of all ``ids`` (one column), for every task."""
    field = packed_positions(ids.select(filter_place(ids[0]).alias("at")), FILTER_BITS)
    return ids.sparkSession.sparkContext.broadcast(field)


def may_be_in(ids: DataFrame, value: Column) -> Column:
    """False only for values that are not among ``ids`` (one column of the same type); never null."""
    shared = shared_filter(ids)

    @F.pandas_udf("boolean")
    def marked(at: pd.Series) -> pd.Series:
        return pd.Series(test_positions(shared.value, at.to_numpy()))

    return marked(filter_place(value))
