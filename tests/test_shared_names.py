"""Sets that share a name don't hold up a load: the catalogue is written and the sets are reported."""

from cardmill import schemas
from cardmill.jobs.catalog import get_or_add_set
from cardmill.plans import card_load
from cardmill.sources.catalog_io import read_catalog

EDIT = {"collector_number": 1, "name": "Ember", "rarity": "common"}


def _edits(spark):
    rows = [{**EDIT, "seq": 1, "riot_id": "AA-001/100", "set_name": "Dawn"},
            {**EDIT, "seq": 2, "riot_id": "BB-001/100", "set_name": "dawn "},
            {**EDIT, "seq": 3, "riot_id": "CC-001/100", "set_name": "Dusk"}]
    return spark.createDataFrame(rows, schemas.CARD_EDITS)


def test_load_writes_and_reports_sets_with_one_name(spark, tmp_path):
    path = f"{tmp_path}/c"
    empty = [spark.createDataFrame([], s) for s in (schemas.CARDS, schemas.SETS, schemas.RARITIES)]
    loaded = card_load.load_card_edits(spark, card_load.stored_catalog(spark, *empty), _edits(spark), out_path=path)
    assert loaded["cards"].count() == 3
    assert {r.code for r in read_catalog(spark, path)["sets"].collect()} == {"aa", "bb", "cc"}
    assert {r.code for r in spark.read.parquet(path + "-shared-set-names").collect()} == {"aa", "bb"}


def test_resolved_sets_are_written(spark, tmp_path):
    _edits(spark).write.parquet(f"{tmp_path}/card_edits.parquet")
    spark.createDataFrame([], schemas.SETS).write.parquet(f"{tmp_path}/catalog_sets.parquet")
    assert get_or_add_set(spark, str(tmp_path), f"{tmp_path}/sets").count() == 3
    assert {r.id for r in spark.read.parquet(f"{tmp_path}/sets-shared-set-names").collect()} == {1, 2}
