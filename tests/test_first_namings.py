"""Loads fold first namings instead of all edits: same states, fewer rows, and no copy of the edits held."""

from pyspark.sql import functions as F

from cardmill import schemas
from cardmill.operators.edits import valid_edits
from cardmill.plans import card_load
from compare import multiset


def _edits(spark, repeats):
    """Made-up edits of three cards; each round names the same things again, under later seqs."""
    made = [
        ("Dawn", "abc-001/120", "Hero, spell,,", "flame", "Rare", "K&T Atelier & Ann", ["Fox", None, "", "fox "], ["swift", ""]),
        ("Dawn ", "ABC-001/120 ", "spell, hero", None, "rare ", "ann", None, []),
        ("Dusk", "abc-002", "\tHero", "Flame, tide", "Odd", None, ["Owl"], None),
        ("Noon", "lonely ", "", "", "Odd", " & ", ["FOX"], ["Swift"]),
    ]
    names = ["set_name", "riot_id", "type_text", "domain_text", "rarity", "artist_text", "tags", "keywords"]
    rows = []
    for i in range(repeats):
        for j, values in enumerate(made):
            row = dict.fromkeys(schemas.CARD_EDITS.names)
            row.update(zip(names, values), seq=1000 - j + 10 * i, collector_number=j, name=f"card {i}", energy=i if j else None)
            rows.append(tuple(row[c] for c in schemas.CARD_EDITS.names))
    rows.append(tuple(None if c == "name" else v for c, v in zip(schemas.CARD_EDITS.names, rows[0])))
    return spark.createDataFrame(rows, schemas.CARD_EDITS)


def test_first_namings_fold_to_the_state_of_all_edits(spark, tmp_path):
    valid = valid_edits(_edits(spark, 20), dedupe=False)
    want, got = card_load.edit_state(valid), card_load.edit_state(valid, str(tmp_path))
    for table in card_load.STATE_TABLES:
        assert got[table].columns == want[table].columns
        assert multiset(got[table].collect()) == multiset(want[table].collect()), table
    assert spark.read.parquet(f"{tmp_path}/first_namings").count() <= 4 * len(card_load.NAMED_BY)


def test_a_load_holds_no_copy_of_the_edits(spark, tmp_path, monkeypatch):
    edits = _edits(spark, 3)

    def refuse(*_):
        raise AssertionError("the edits are held")

    monkeypatch.setattr(type(edits), "persist", refuse)
    monkeypatch.setattr(type(edits), "cache", refuse)
    state, last = card_load.judge_and_fold(edits, f"{tmp_path}/state", f"{tmp_path}/quarantine")
    assert last == edits.where("name is not null").agg(F.max("seq")).first()[0]
    assert state["cards"].count() == 3
    assert [r["rule"] for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == ["null_required"]
