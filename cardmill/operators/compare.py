"""Differences between two versions of a table.

Rows are first summed up in digests, one for each range of ids. Ranges with equal
digests on both sides hold equal rows and drop out; only rows of the other
ranges are joined and compared column by column. Comparing two large tables
with few changes so moves little more than the digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ids in one range.
RANGE = 4096


def _row_hash(columns: list[str]) -> Column:
    # Hashing skips NULLs, so which columns are NULL is hashed as well.
    return F.xxhash64(*columns, F.array(*(F.col(c).isNull() for c in columns)))


def _digests(rows: DataFrame, columns: list[str], side: str) -> DataFrame:
    """Per range: how many rows there are, and two sums of their hashes that don't depend on order."""
    hashed = rows.select("_range", _row_hash(columns).alias("h"))
    return hashed.groupBy("_range").agg(
        F.struct(F.count(F.lit(1)), F.sum(F.col("h").cast("decimal(20,0)")), F.bit_xor("h")).alias(side))


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str], width: int = RANGE) -> DataFrame:
    """(keys, change, changed_columns): rows that only one side has, or that differ in another column.

    ``change`` is 'added', 'removed' or 'changed'. NULL equals NULL and text compares
    exactly. ``keys`` are whole numbers that identify a row on either side;
    the first one makes up the ranges.
    """
    columns = sorted(set(old.columns) - set(keys))
    every = [*keys, *columns]
    part = F.floor(F.col(keys[0]) / width).alias("_range")
    before, after = (t.select("*", part) for t in (old, new))
    digests = _digests(before, every, "old").join(_digests(after, every, "new"), "_range", "full_outer")
    unequal = digests.where(~F.col("old").eqNullSafe(F.col("new"))).select("_range")

    def side(rows: DataFrame, name: str) -> DataFrame:
        values = F.struct(F.lit(1).alias("there"), *columns).alias(name)
        return rows.join(unequal, "_range", "left_semi").select(*keys, values)

    both = side(before, "old").join(side(after, "new"), keys, "full_outer")
    differing = F.array_compact(F.array(F.lit(None).cast("string"), *(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    return both.select(*keys, change.alias("change"),
                       F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")
                       ).where("change is not null")
