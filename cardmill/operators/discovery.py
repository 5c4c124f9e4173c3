"""Finding unique keys, references and misspelt names in tables that declare none."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructType

from cardmill.functions.card_ids import name_key

#: Base-2 logarithm of the registers in a sketch, the relative error this gives, and how many such errors an estimate may be off.
SKETCH, ERROR, MARGIN = 14, 0.0082, 6
#: Column sets judged in one aggregate.
SETS_AT_ONCE = 64


def _compared(table: DataFrame, column: str) -> Column:
    return name_key(f"`{column}`") if isinstance(table.schema[column].dataType, StringType) else F.col(f"`{column}`")


def _counts(tables: dict[str, DataFrame], asked: dict[str, list[tuple]], measure) -> dict[tuple, int]:
    """``measure`` of every asked column set, for all tables in one job."""
    frames, order = [], {}
    for name, sets in asked.items():
        for at in range(0, len(sets), SETS_AT_ONCE):
            part = sets[at:at + SETS_AT_ONCE]
            order[len(frames)] = [(name, s) for s in part]
            frames.append(tables[name].agg(F.array(*(measure(s).cast("long") for s in part)).alias("n")).select(
                F.lit(len(frames)).alias("frame"), "n"))
    if not frames:
        return {}
    got = reduce(DataFrame.unionByName, frames).collect()
    return {key: n for r in got for key, n in zip(order[r["frame"]], r["n"], strict=True)}


def propose_keys(tables: dict[str, DataFrame], tolerance: float = 0.05) -> list[tuple[str, list[str], int]]:
    """(table, columns, surplus) of every minimal key: a column set whose surplus is at most ``tolerance`` of the rows.

    The surplus is the number of rows less the distinct combinations. Columns with
    a NULL and nested columns take no part; text compares without trailing spaces
    and lower-cased. Sets grow level by level, and no set that contains a key is
    looked at. A sketch of fixed size rules out the sets that are far from
    unique; only the others are counted exactly.
    """
    nested = (ArrayType, MapType, StructType)
    flat = {name: [f.name for f in t.schema.fields if not isinstance(f.dataType, nested)] for name, t in tables.items()}
    filled = _counts(tables, {n: [(c,) for c in ["", *columns]] for n, columns in flat.items()},
                     lambda s: F.count(F.col(f"`{s[0]}`")) if s[0] else F.count(F.lit(1)))
    rows = {n: filled[n, ("",)] for n in tables}
    columns = {n: [c for c in flat[n] if filled[n, (c,)] == rows[n]] for n in tables if rows[n]}
    ready = {n: tables[n].select(*(_compared(tables[n], c).alias(c) for c in used)) for n, used in columns.items() if used}

    def together(s: tuple) -> Column:
        return F.struct(*(F.col(f"`{c}`") for c in s))

    found, level = [], {n: [(c,) for c in sorted(columns[n])] for n in ready}
    while any(level.values()):
        estimates = _counts(ready, level, lambda s: F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(together(s)), F.lit(SKETCH))))
        likely = {n: [s for s in sets if estimates[n, s] >= (1 - tolerance) * rows[n] * (1 - MARGIN * ERROR)] for n, sets in level.items()}
        exact = _counts(ready, likely, lambda s: F.count_distinct(together(s)))
        keys = {(n, s): rows[n] - d for (n, s), d in exact.items() if rows[n] - d <= tolerance * rows[n]}
        found += [(n, list(s), surplus) for (n, s), surplus in keys.items()]
        for n, sets in level.items():
            open_sets = {s for s in sets if (n, s) not in keys}
            grown = {tuple(sorted({*a, *b})) for a, b in combinations(sorted(open_sets), 2) if a[:-1] == b[:-1]}
            level[n] = sorted(s for s in grown if all(part in open_sets for part in combinations(s, len(s) - 1)))
    return found


def propose_references(tables: dict[str, DataFrame], tolerance: float = 0.05) -> DataFrame:
    """Pairs of columns of one type where at most ``tolerance`` of the first one's distinct values are missing in the second.

    BIGINT and STRING columns take part; text compares without trailing spaces and
    lower-cased. One shuffle brings equal values of all columns together. Values
    held by the same columns are counted as one, and only these few kinds of
    values are compared in pairs.
    """
    values = []
    for name, table in tables.items():
        for text in (False, True):
            kind = StringType if text else LongType
            used = [f.name for f in table.schema.fields if isinstance(f.dataType, kind)]
            if used:
                cells = F.array(*(F.struct(F.lit(c).alias("column"), _compared(table, c).alias("value")) for c in used))
                values.append(table.select(F.inline(cells)).where("value is not null").distinct().select(
                    F.struct(F.lit(name).alias("table"), "column").alias("place"), F.lit(text).alias("text"),
                    F.col("value").cast("string").alias("value")))
    held = reduce(DataFrame.unionByName, values).groupBy("text", "value").agg(F.sort_array(F.collect_set("place")).alias("places"))
    kinds = held.groupBy("text", "places").agg(F.count(F.lit(1)).alias("n"))
    sizes = kinds.select("text", F.explode("places").alias("place"), "n").groupBy("text", "place").agg(F.sum("n").alias("size"))
    shared = (kinds.select(F.explode("places").alias("from"), "places", "n").select("from", F.explode("places").alias("to"), "n")
              .where(F.col("from") != F.col("to")).groupBy("from", "to").agg(F.sum("n").alias("shared")))
    # Of a column without any value nothing can be missing, and columns that share none miss all.
    both = shared.join(sizes.select(F.col("place").alias("from"), F.col("size").alias("distinct_values")), "from").join(
        sizes.select(F.col("place").alias("to"), F.col("size").alias("others")), "to")
    missing = F.col("distinct_values") - F.col("shared")
    return both.where(missing <= F.col("distinct_values") * F.lit(tolerance)).select(
        F.col("from.table").alias("from_table"), F.col("from.column").alias("from_column"), F.col("to.table").alias("to_table"),
        F.col("to.column").alias("to_column"), "distinct_values", missing.alias("missing"), (F.col("others") - F.col("shared")).alias("unused"))


def near_names(names: DataFrame) -> DataFrame:
    """(group, name_a, name_b): names of one group that a single inserted, deleted or replaced character tells apart.

    Each name is written once for every character it has, without that character.
    Names that agree in such a rest and in the place of the gap differ by a replaced
    character; a name that equals another's rest lacks one. Both are equality
    joins whose every match is a pair to report. ``names`` has distinct (group, name).
    """
    names = names.where("name != ''")
    at = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")
    rest = F.concat(F.substring("name", F.lit(1), F.col("at") - 1), F.substring("name", F.col("at") + 1, F.length("name")))
    gaps = names.select("group", "name", at).select("group", "name", "at", rest.alias("rest"))
    replaced = gaps.withColumnRenamed("name", "a").join(gaps.withColumnRenamed("name", "b"), ["group", "at", "rest"]).where("a < b")
    shorter = names.select("group", F.col("name").alias("a"), F.col("name").alias("rest"))
    lacking = shorter.join(gaps.select("group", F.col("name").alias("b"), "rest"), ["group", "rest"])
    pairs = replaced.select("group", "a", "b").unionByName(lacking.select("group", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return pairs.distinct().select("group", F.col("a").alias("name_a"), F.col("b").alias("name_b"))
