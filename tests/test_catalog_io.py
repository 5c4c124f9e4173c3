"""Catalogue folders: exact round trip, empty absent tables, refusal of incomplete folders."""

import os
import tempfile

import pytest

from cardmill import schemas
from cardmill.sources.catalog_io import IncompleteCatalog, metadata_frame, read_catalog, write_catalog
from cardmill.sources.tables import Inputs
from compare import multiset


def test_round_trip_and_absent_tables(spark, data_root):
    inp = Inputs(spark, os.path.join(data_root, "odd"))
    tables = {"cards": inp.catalog_cards, "sets": inp.catalog_sets, "rarities": inp.catalog_rarities}
    path = tempfile.mkdtemp(prefix="catalog-") + "/c"
    write_catalog(tables, path, metadata_frame(spark, content_version="v1"))
    back = read_catalog(spark, path)
    for name, df in tables.items():
        assert back[name].schema == schemas.CATALOG[name]
        assert multiset(back[name].collect()) == multiset(df.collect())
    assert back["types"].count() == 0 and back["types"].schema == schemas.CATALOG["types"]
    meta = back["metadata"].collect()
    assert len(meta) == 1 and meta[0].id == 1 and meta[0].content_version == "v1"


def test_folder_without_metadata_is_refused(spark, data_root):
    inp = Inputs(spark, os.path.join(data_root, "sf0.001"))
    path = tempfile.mkdtemp(prefix="partial-") + "/c"
    inp.catalog_cards.write.parquet(f"{path}/cards")
    with pytest.raises(IncompleteCatalog):
        read_catalog(spark, path)
