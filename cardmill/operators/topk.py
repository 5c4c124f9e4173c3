"""Top-k rows per group that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    rank_col: str = "rank", salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols``.

    First each group is split by a hash salt and only the top k of every
    (group, salt) part survive; the final ranking then sees at most
    ``k * salt_buckets`` rows per group, however large the group is.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
    pre = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    trimmed = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(pre))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return trimmed.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
