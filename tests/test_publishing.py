"""Repair, comparison and checks of catalogues built here, and feed files written here."""

import json
import random

import pytest

from cardmill import schemas
from cardmill.jobs import feed_files, publishing
from cardmill.operators.compare import changed_rows
from cardmill.operators.repair import repair_catalog
from cardmill.operators.union import merge_catalogs
from cardmill.sources.catalog_io import IncompleteCatalog, metadata_frame, write_catalog


def test_changed_rows_follow_the_laws(spark):
    rng = random.Random(1)
    old = {i: (rng.choice([None, 1, 2]), rng.choice([None, "a", "A", "a "])) for i in range(300)}
    new = {i: v if i < 200 or rng.random() < 0.7 else (v[1] and 1, v[1]) for i, v in old.items() if i != 7} | {900: (None, None)}
    new[3] = (None, "1") if old[3] != (None, "1") else (1, None)

    def frame(rows, parts):
        return spark.createDataFrame([(i, *v) for i, v in rows.items()], "id long, n int, t string").repartition(parts)

    def diff(a, b):
        return {(r.id, r.change, tuple(r.changed_columns)) for r in changed_rows(frame(a, 3), frame(b, 2), ["id"], width=16).collect()}

    want = {(i, "changed", tuple(c for c, x, y in zip("nt", old[i], new[i], strict=True) if x != y)) for i in old.keys() & new.keys() if old[i] != new[i]}
    assert diff(old, new) == want | {(7, "removed", ()), (900, "added", ())}
    assert diff(new, old) == want | {(7, "added", ()), (900, "removed", ())}
    assert diff(old, old) == set()


def _tables(spark):
    cards = [{"id": 1, "riot_id": "A-1", "name": "old", "rarity_id": 9, "set_id": 1, "energy": 2, "cardmarket_id": 5},
             {"id": 4, "riot_id": "a-1 ", "name": "new", "rarity_id": 1, "set_id": 1, "energy": None, "cardmarket_id": 6, "img": ""},
             {"id": 2, "riot_id": "A-2", "name": "x", "rarity_id": 9, "set_id": 1}, {"id": 3, "riot_id": "A-3", "name": "y", "rarity_id": 1, "set_id": 8},
             {"id": 5, "riot_id": None, "name": "z", "rarity_id": 1, "set_id": 1}, {"id": 6, "riot_id": None, "name": "z", "rarity_id": 1, "set_id": 1}]
    rows = {"cards": cards, "sets": [{"id": 1, "code": "a", "name": "A"}], "rarities": [{"id": 1, "name": "common"}], "tags": [{"id": 1, "name": "t"}],
            "card_tags": [{"card_id": c, "tag_id": t} for c, t in [(1, 1), (4, 1), (4, 1), (4, 7), (2, 1), (77, 1), (5, 1)]]}
    return {n: spark.createDataFrame(rows.get(n, []), s) for n, s in schemas.CATALOG.items()}


def test_repair_merges_cards_moves_links_and_is_done_after_one_run(spark, tmp_path):
    found = repair_catalog(_tables(spark), f"{tmp_path}/1")
    cards = {r.id: r for r in found.tables["cards"].collect()}
    assert sorted(cards) == [1, 5, 6]
    one = cards[1]
    assert (one.riot_id, one.name, one.rarity_id, one.energy, one.cardmarket_id, one.img) == ("a-1 ", "new", 1, 2, 5, "")
    assert [tuple(r) for r in found.merged.collect()] == [(4, 1)]
    assert {(r.id, r.reason) for r in found.cards_set_aside.collect()} == {(2, "no such rarity"), (3, "no such set")}
    assert sorted(tuple(r) for r in found.tables["card_tags"].collect()) == [(1, 1), (5, 1)]
    assert {(r.card_id, r.dimension_id, r.reason) for r in found.links_set_aside.collect()} == {
        (1, 7, "no such row"), (2, 1, "no such card"), (77, 1, "no such card")}
    again = repair_catalog(found.tables, f"{tmp_path}/2")
    for name in schemas.CATALOG:
        assert sorted(again.tables[name].collect(), key=str) == sorted(found.tables[name].collect(), key=str)
    assert again.merged.isEmpty() and again.cards_set_aside.isEmpty() and again.links_set_aside.isEmpty()


def test_merging_moves_ids_and_is_done_after_one_run(spark, tmp_path):
    theirs = {
        "cards": [{"id": 1, "riot_id": "a-9", "name": "new", "rarity_id": 2, "set_id": 5, "cardmarket_id": 8},
                  {"id": 2, "riot_id": "A-1", "name": "better", "rarity_id": 1, "set_id": 6, "img": "i"},
                  {"id": 3, "riot_id": None, "name": "keyless", "rarity_id": 1, "set_id": 6}],
        "sets": [{"id": 4, "code": "0", "name": "unused"}, {"id": 5, "code": "b", "name": "B"}, {"id": 6, "code": "A ", "name": "other A"}],
        "rarities": [{"id": 1, "name": "rare", "sort_order": 3}, {"id": 2, "name": "COMMON"}],
        "tags": [{"id": 1, "name": "u"}, {"id": 2, "name": "T"}],
        "card_tags": [{"card_id": c, "tag_id": t} for c, t in [(1, 1), (1, 2), (2, 2), (3, 1)]]}
    stored = _tables(spark)
    other = {n: spark.createDataFrame(theirs.get(n, []), s) for n, s in schemas.CATALOG.items()}
    found = merge_catalogs(stored, other, f"{tmp_path}/1")
    cards = {r.id: r for r in found.tables["cards"].collect()}
    assert sorted(cards) == [1, 2, 3, 4, 5, 6, 7]
    assert (cards[1].riot_id, cards[1].name, cards[1].rarity_id, cards[1].set_id, cards[1].energy, cards[1].cardmarket_id, cards[1].img) == (
        "A-1", "better", 2, 1, 2, 5, "i")
    assert (cards[7].name, cards[7].rarity_id, cards[7].set_id, cards[7].cardmarket_id) == ("new", 1, 2, None)
    assert {(r.id, r.code, r.name) for r in found.tables["sets"].collect()} == {(1, "a", "A"), (2, "b", "B"), (3, "0", "unused")}
    assert {(r.id, r.name, r.sort_order) for r in found.tables["rarities"].collect()} == {(1, "common", None), (2, "rare", 3)}
    links = {tuple(r) for r in stored["card_tags"].collect()}
    assert sorted(tuple(r) for r in found.tables["card_tags"].collect()) == sorted(links | {(7, 1), (7, 2)})
    assert {(r.other_id, r.id) for r in found.ids.where("table_name = 'cards'").collect()} == {(1, 7), (2, 1)}
    again = merge_catalogs(found.tables, other, f"{tmp_path}/2")
    for name in schemas.CATALOG:
        assert sorted(again.tables[name].collect(), key=str) == sorted(found.tables[name].collect(), key=str)


def test_folders_are_checked_and_compared(spark, tmp_path):
    tables, rules = _tables(spark), [("row:energy", "cards", "energy > 2"), ("row:tag", "tags", "name = 't'")]
    write_catalog(tables, f"{tmp_path}/a", metadata_frame(spark, "1", "2026-01-01"))
    write_catalog({"cards": tables["cards"].where("id != 2")}, f"{tmp_path}/b", metadata_frame(spark, "1", "2026-01-01"))
    got = {tuple(r) for r in publishing.check_catalog_folder(spark, f"{tmp_path}/a", rules, f"{tmp_path}/report").collect()}
    assert got == {("cards", "row:energy", "1"), *(("cards", "required:riot_id", k) for k in "56"),
                   *(("cards", "required:collector_number", k) for k in "123456")}
    assert not spark.read.parquet(f"{tmp_path}/report/verdict").first()[0]
    changes = publishing.compare_folders(spark, f"{tmp_path}/a", f"{tmp_path}/b", f"{tmp_path}/diff")
    assert {tuple(r)[:4] for r in changes.where("table_name != 'card_tags'").collect()} == {
        ("cards", 2, None, "removed"), ("sets", 1, None, "removed"), ("rarities", 1, None, "removed"), ("tags", 1, None, "removed")}
    assert changes.where("table_name = 'card_tags' and linked_id is not null").count() == 6
    tables["cards"].write.parquet(f"{tmp_path}/c/cards")
    with pytest.raises(IncompleteCatalog):
        publishing.compare_folders(spark, f"{tmp_path}/a", f"{tmp_path}/c")


def test_feed_files_load_and_broken_ones_are_named(spark, tmp_path):
    page = {"version": 3, "createdAt": "2026-01-01T00:00:00+0200", "products": [{"idProduct": 5, "trend": 1.25, "avg-foil": None}, {"idProduct": 5}, {}]}
    whole = json.dumps(page, indent=1)
    files = {"1": whole, "2": whole[:-1], "3": "", "4": f"[{whole}]", "5": whole + "}", "6": whole + whole, "7": '{"version": 4}'}
    for feed in ("content", "products", "prices"):
        (tmp_path / feed).mkdir()
    for name, text in files.items():
        (tmp_path / "prices" / f"{name}.json").write_text(text)
    doc = {"game": "é\n\"", "sets": [{"id": "A", "cards": None}, {"id": "B", "cards": [{"id": "B-1", "stats": {"energy": 2}}, {"id": None}]}]}
    (tmp_path / "content" / "doc-12.json").write_text(json.dumps(doc, indent=2))
    (tmp_path / "products" / "1.json").write_text('{"products": [{"name": "cut o')
    got = {tuple(r) for r in feed_files.load_feed_files(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got == {("content", 12, "loaded", 2, 1), ("products", 1, "broken", None, None), ("prices", 1, "loaded", 3, 1), ("prices", 7, "loaded", 0, 0),
                   *(("prices", n, "broken", None, None) for n in range(2, 7))}
    pages = {r.page_id: r for r in spark.read.parquet(f"{tmp_path}/out/price_pages.parquet").collect()}
    assert sorted(pages) == [1, 7] and pages[1].products[0].trend == 1.25 and pages[1].createdAt == page["createdAt"]
    row = spark.read.parquet(f"{tmp_path}/out/content_docs.parquet").first()
    assert row.game == doc["game"] and row.sets[1].cards[0].stats.energy == 2
    assert spark.read.parquet(f"{tmp_path}/out/broken_files").count() == 6
