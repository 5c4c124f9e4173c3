"""Parsing of composite card ids and name keys.

Card ids look like ``CODE-NUMBER[/DENOMINATOR]`` (``ABCD-007a/240``,
``VEN-R01``, ``ABCD-P-002/014``). Every function maps NULL to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_key(col) -> Column:
    """Match key for names: trailing spaces removed, lower-cased (accents kept)."""
    return F.lower(F.rtrim(_c(col)))


def set_code(riot_id) -> Column:
    """Text before the first ``-``; the whole id when there is none. Case kept."""
    return F.substring_index(_c(riot_id), "-", 1)


def set_key(riot_id) -> Column:
    """Match key of the set an id belongs to."""
    return name_key(set_code(riot_id))


def count_denominator(riot_id) -> Column:
    """Digits right after the first ``/`` as an int; NULL if absent or above 65535."""
    digits = F.regexp_extract(_c(riot_id), r"^[^/]*/([0-9]+)", 1)
    significant = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    value = F.when(
        (F.length(digits) > 0) & (F.length(significant) <= 5),
        significant.try_cast("int"),
    )
    return F.when(value <= 65535, value)


def collector_part(riot_id) -> Column:
    """Text after the last ``-``, cut before its first ``/``. Leading zeros kept."""
    return F.substring_index(F.substring_index(_c(riot_id), "-", -1), "/", 1)


def is_main_set(riot_id) -> Column:
    """True when the collector part is digits plus an optional ``a``, ``A`` or ``*``."""
    return collector_part(riot_id).rlike(r"^[0-9]+[aA*]?\z")


def card_key(riot_id) -> Column:
    """Merge key of a card: its riot id without trailing spaces, lower-cased."""
    return name_key(riot_id)


def quoted(delimiter: str) -> str:
    """A Java regular expression matching ``delimiter`` literally."""
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_first(text, delimiter: str):
    """(head, rest) of ``text`` at the first literal ``delimiter``; rest NULL if absent."""
    parts = F.split(_c(text), quoted(delimiter), 2)
    return F.get(parts, 0), F.get(parts, 1)


def split_tokens(text, delimiter: str) -> Column:
    """Array of tokens split on a literal delimiter, each trimmed of spaces."""
    return F.transform(F.split(_c(text), quoted(delimiter)), lambda t: F.trim(t))
