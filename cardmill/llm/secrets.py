"""Secrets in texts, found through a trigram inverted index.

Every rule is a regular expression. From its syntax tree a Boolean query over
trigrams is derived: any text that matches the rule contains all trigrams of at
least one alternative. The index holds (trigram, document) postings for the
trigrams that some rule asks for; postings are intersected per alternative, and
only the documents that satisfy a rule's query are searched with its
expression. A rule without mandatory trigrams is searched in every document.

Everything runs as DataFrame expressions. Positions come from splitting a text
at the matches: the lengths of the parts between matches and of the matches add
up to each start, in code points.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

try:
    from re import _parser as syntax
except ImportError:  # before Python 3.11
    import sre_parse as syntax


@dataclass(frozen=True)
class Rule:
    """``kind`` names the spans; a match counts if ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs of 24 or more digits are the runs of [0-9a-f]+ that are long enough.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Further credentials with a fixed, recognisable form.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
#: Strings followed at once while a query is derived; beyond it the derivation starts a new segment.
MAX_STRINGS = 64


def _strings(node) -> list[str] | None:
    """All strings that a syntax node can match, lower-cased; None if there are too many to list."""
    kind, value = node
    name = str(kind)
    if name == "LITERAL":
        return [chr(value).lower()]
    if name == "IN":
        found = []
        for what, x in value:
            if str(what) == "LITERAL":
                found.append(chr(x).lower())
            elif str(what) == "RANGE" and x[1] - x[0] < 8:
                found += [chr(c).lower() for c in range(x[0], x[1] + 1)]
            else:
                return None
        return sorted(set(found)) if len(found) <= 8 else None
    if name == "BRANCH":
        return _joined_options(value[1])
    if name == "SUBPATTERN":
        return _listed(value[-1])
    if name in ("MAX_REPEAT", "MIN_REPEAT"):
        low, high, inner = value
        once = _listed(inner)
        if once is None or high > 3:
            return None
        out = sorted({"".join(p) for n in range(low, int(high) + 1) for p in itertools.product(once, repeat=n)})
        return out if len(out) <= MAX_STRINGS else None
    return None


def _joined_options(branches) -> list[str] | None:
    options = [_listed(b) for b in branches]
    return None if None in options else sorted(set(itertools.chain.from_iterable(options)))


def _listed(nodes) -> list[str] | None:
    """All strings that a sequence of nodes can match."""
    out = [""]
    for node in nodes:
        more = _strings(node)
        if more is None or len(out) * len(more) > MAX_STRINGS:
            return None
        out = [a + b for a in out for b in more]
    return out


def _segments(nodes):
    """Sets of strings of which any match of the sequence contains one each."""
    now = [""]
    for node in nodes:
        more = _strings(node)
        if more is not None and len(now) * len(more) <= MAX_STRINGS:
            now = [a + b for a in now for b in more]
            continue
        yield now
        now = more if more is not None else [""]
        kind, value = node
        if more is None and str(kind) == "SUBPATTERN":
            yield from _segments(value[-1])
        elif more is None and str(kind) in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
            yield from _segments(value[2])
    yield now


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which any matching text holds one completely; empty if the rule has no mandatory trigram.

    Trigrams are lower-cased, so the query also holds for letters in either case.
    """
    best: list[frozenset[str]] = []
    for strings in _segments(syntax.parse(pattern)):
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() in sets:
            continue
        smallest = [s for s in sets if not any(o < s for o in sets)]
        if not best or min(map(len, smallest)) > min(map(len, best)):
            best = sorted(smallest, key=sorted)
    return best


def postings(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """(trigram, key): the documents that hold each of ``trigrams``, in either case."""
    low = docs.select(F.col(key).alias("key"), F.lower(text).alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in trigrams)))
    return low.select(F.explode(held).alias("trigram"), "key")


def candidates(docs: DataFrame, key: str, text: str, rules=RULES) -> DataFrame:
    """(key, kinds): the kinds of rules whose trigram query each document satisfies."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    wanted = sorted({g for q in queries.values() for option in q for g in option})
    held = postings(docs, key, text, wanted).groupBy("key").agg(F.collect_set("trigram").alias("held"))

    def holds(option) -> Column:
        return F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(option))))) == len(option)

    kinds = F.array_compact(F.array(*(
        F.when(reduce(Column.__or__, map(holds, options)), F.lit(kind)) for kind, options in queries.items() if options)))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


SPANS_TYPE = "array<struct<start:bigint,kind:int,stop:bigint>>"


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Spans of one rule: leftmost matches that don't overlap, short ones dropped."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind"), stop.alias("stop")))
        kept = F.length(piece["part"]) >= rule.least
        return F.struct(stop.alias("at"), F.when(kept, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS_TYPE).alias("spans"))
    return F.aggregate(pieces, start, add, lambda seen: seen["spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules=RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: (start, kind, stop) of every span, by start and kind.

    ``kind`` is the rule's place in ``rules``; positions are code points and
    ``stop`` is exclusive. A null text has no spans. Rows with equal ids share
    their candidates, which only adds searches. A column of ``docs`` that is
    already called ``secrets`` is replaced.
    """
    found = candidates(docs, id_col, text_col, rules).withColumnsRenamed({"key": "_key", "kinds": "_kinds"})
    joined = docs.drop("secrets").join(found, F.col(id_col).eqNullSafe(F.col("_key")), "left")
    text, none = F.coalesce(F.col(text_col), F.lit("")), F.array().cast(SPANS_TYPE)
    spans = []
    for i, rule in enumerate(rules):
        asked = F.array_contains("_kinds", rule.kind) if trigram_query(rule.pattern) else text.rlike(rule.pattern)
        spans.append(F.when(asked, _spans(text, rule, i)).otherwise(none))
    return joined.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("_key", "_kinds")


def span_count(spans: Column, kind: int) -> Column:
    """How many spans belong to the rule in place ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column, rules=RULES) -> Column:
    """``kind:start:stop`` of every span, joined by commas."""
    names = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mask``."""

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        part = F.when(span["start"] >= done["at"], F.array(gap, F.lit(mask))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), F.concat(done["parts"], part).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(spans, start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
