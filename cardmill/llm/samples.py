"""Bounded samples of labelled rows, for fitting small models on the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int):
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, id_col: str, most: int, columns: Sequence[Column | str] = ("*",)) -> DataFrame:
    """``columns`` of at most ``most`` rows, spread evenly over the ids by their hash.

    All rows are kept when there are no more than ``most``. Only ids are read to
    count the rows; no rows are sorted to choose the sample. Only ``columns`` are
    gathered, so texts stay where they are if those are features.
    """
    total = rows.select(id_col).count()
    if total <= most:
        return rows.select(*columns)
    share = int((1 << 30) * most / total)
    return rows.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) < share).select(*columns).limit(most)
