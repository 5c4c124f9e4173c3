"""Edge cases of id parsing, splitting, merge policy, dimensions, links, patches and audits."""

import datetime as dt

from pyspark.sql import functions as F

from cardmill import schemas
from cardmill.functions.card_ids import (
    collector_part, count_denominator, is_main_set, set_code, split_first,
)
from cardmill.operators import dimensions as dims
from cardmill.operators import quality
from cardmill.operators.edits import valid_edits
from cardmill.operators.links import insert_card_tag, link_state, named_links
from cardmill.operators.merge import card_state, merge_cards

ID_CASES = [
    ("AAA-001/298", "AAA", 298, "001", True),
    ("AAA-007a/298", "AAA", 298, "007a", True),
    ("AAA-007A/298", "AAA", 298, "007A", True),
    ("AAA-299*/298", "AAA", 298, "299*", True),
    ("AAA-007b/298", "AAA", 298, "007b", False),
    ("VEN-R01", "VEN", None, "R01", False),
    ("AAA-P-012/024", "AAA", 24, "012", True),
    ("AAA-5/12x", "AAA", 12, "5", True),
    ("AAA-5/", "AAA", None, "5", True),
    ("123", "123", None, "123", True),
    ("AAA-1/70000", "AAA", None, "1", True),
    ("AAA-1 /2", "AAA", 2, "1 ", False),
    (None, None, None, None, None),
]


def test_id_parsing(spark):
    df = spark.createDataFrame([(c[0],) for c in ID_CASES], "riot_id string")
    got = df.select("riot_id", set_code("riot_id"), count_denominator("riot_id"),
                    collector_part("riot_id"), is_main_set("riot_id")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(ID_CASES, key=str)


def test_split_first(spark):
    df = spark.createDataFrame([("A & B & C",), ("R&D Studio",), ("A & ",)], "t string")
    head, rest = split_first("t", " & ")
    got = {tuple(r) for r in df.select(head, rest).collect()}
    assert got == {("A", "B & C"), ("R&D Studio", None), ("A", "")}


def _edits(spark, rows):
    """Card edits built for the test; unspecified columns are NULL."""
    cols = [f.name for f in schemas.CARD_EDITS.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.CARD_EDITS)


def _edit(seq, riot_id="AAA-001/10", **kw):
    base = dict(seq=seq, edited_at=dt.datetime(2026, 1, 1), set_name="Set A", riot_id=riot_id,
                collector_number=1, name="Card", rarity="Common")
    base.update(kw)
    return base


def test_merge_policy_last_non_null(spark):
    stored = spark.createDataFrame(
        [(7, "AAA-001/10", 1, "Old", 1, 1, 555, None, None, None, None, "x", None, None, None)], schemas.CARDS)
    e = _edits(spark, [_edit(1, name="A", energy=3, might=5), _edit(2, name="B", might=0),
                       _edit(3, riot_id="aaa-001/10 ", name="C")])
    v = valid_edits(e)
    rar = spark.createDataFrame([(1, 1, "common")], schemas.RARITIES)
    sets = spark.createDataFrame([(1, "aaa", "Set A", None, None, None, None)], schemas.SETS)
    after, touched = merge_cards(stored, card_state(v), rar, sets)
    row = after.collect()
    assert len(row) == 1
    r = row[0]
    assert (r.id, r.name, r.energy, r.might, r.cardmarket_id, r.img, r.riot_id) == (
        7, "C", 3, 0, 555, "x", "aaa-001/10 ")


def test_rarity_first_spelling_and_ids(spark):
    stored = spark.createDataFrame([(1, 1, "common")], schemas.RARITIES)
    e = _edits(spark, [_edit(1, rarity="COMMON"), _edit(2, rarity="Promo"), _edit(3, rarity="promo")])
    after = dims.apply_rarity_state(stored, dims.rarity_state(valid_edits(e)))
    assert sorted(map(tuple, after.collect())) == [(1, 1, "common"), (2, None, "Promo")]


def test_set_keeps_first_name_and_first_denominator(spark):
    e = _edits(spark, [_edit(1, riot_id="AAA-001", set_name="First"),
                       _edit(2, riot_id="aaa-002/298", set_name="Second"),
                       _edit(3, riot_id="AAA-003/300", set_name="Third")])
    empty = spark.createDataFrame([], schemas.SETS)
    got = dims.apply_set_state(empty, dims.set_state(valid_edits(e))).collect()
    assert [(r.id, r.code, r.name, r.card_count_denominator) for r in got] == [(1, "aaa", "First", 298)]


def test_tag_flags(spark):
    e = _edits(spark, [_edit(1, riot_id="A-1", tags=["Elf"]), _edit(2, riot_id="A-1", tags=["elf"]),
                       _edit(3, riot_id="A-2", tags=["Elf"])])
    got = sorted((r.seq, r.got_inserted) for r in insert_card_tag(valid_edits(e)).collect())
    assert got == [(1, True), (2, False), (3, True)]


def test_type_tokens_and_artists(spark):
    e = _edits(spark, [_edit(1, type_text=" Unit, GEAR,,unit,", artist_text="Ana Li & R&D Studio"),
                       _edit(2, type_text=None), _edit(3, type_text=""),
                       _edit(4, type_text="spell", artist_text="ana li")])
    v = valid_edits(e)
    links, _ = link_state(v, "types")
    assert sorted(r.key for r in links.collect()) == ["gear", "spell", "unit"]
    alinks, firsts = link_state(v, "artists")
    assert sorted(r.artist for r in named_links(alinks, firsts, "artist").collect()) == ["Ana Li", "R&D Studio"]


def test_upsert_overwrites_with_null(spark):
    table = spark.createDataFrame([(1, "swift", "r1", "x", None, None, None)], schemas.KEYWORDS)
    presets = spark.createDataFrame([(1, "keywords", "Swift ", None, None, "r1", None, None, None, None)],
                                    schemas.DIM_PRESETS)
    after, touched = dims.upsert_dimension(table, presets, schemas.DIMENSION_COLUMNS["keywords"])
    r = after.collect()
    assert len(r) == 1 and r[0].id == 1 and r[0].formatting is None and r[0].name == "Swift "


def test_audit_unique_and_foreign_keys(spark):
    types = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, None, "c"), (4, None, "d")], schemas.TYPES)
    v = quality.check_unique(types, "types", "sort_order").collect()
    assert [(r.key, r.detail) for r in v] == [("1", "2")]
    links = spark.createDataFrame([(1, 9)], "card_id bigint, tag_id bigint")
    tags = spark.createDataFrame([(1, "elf")], schemas.TAGS)
    fk = quality.check_foreign_key(links, "card_tags", "tag_id", tags, row_key="card_id").collect()
    assert len(fk) == 1 and fk[0].detail == "9"


def test_rejects_add_no_dimension_rows(spark):
    e = _edits(spark, [_edit(1, rarity=None), _edit(2, energy=128, rarity="Mythic"),
                       _edit(3, riot_id="ABCDEFGHI-1", rarity="Epic")])
    v = valid_edits(e)
    assert v.count() == 0
    stored = spark.createDataFrame([(1, 1, "common")], schemas.RARITIES)
    assert dims.apply_rarity_state(stored, dims.rarity_state(v)).count() == 1
