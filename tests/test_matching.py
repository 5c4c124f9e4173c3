"""Product proposals for cards without a marketplace id, on a small made-up catalogue."""

import json
import tempfile

from cardmill import schemas
from cardmill.jobs import market


def test_only_unambiguous_matches_are_proposed(spark):
    root = tempfile.mkdtemp(prefix="matching-")

    def write(name, rows):
        spark.createDataFrame(rows, schemas.INPUTS[name]).write.parquet(f"{root}/{name}.parquet")

    write("catalog_sets", [{"id": 1, "code": "aa", "name": "A", "cardmarket_id": 70}, {"id": 2, "code": "bb", "name": "B"}])
    names = {1: "Owl ", 2: "fox", 3: "Newt", 4: "Twin", 5: "Twin", 6: "Taken", 7: "Box"}
    cards = [{"id": i, "riot_id": f"AA-{i}", "name": n, "set_id": 1} for i, n in names.items()]
    cards += [{"id": 8, "riot_id": "BB-8", "name": "Owl", "set_id": 2}, {"id": 9, "riot_id": "AA-9", "name": "Held", "set_id": 1, "cardmarket_id": 16}]
    write("catalog_cards", cards)
    products = [(11, " owl", 5), (12, "Fox", 5), (13, "FOX", 5), (15, "twin", 5), (16, "taken", 5), (17, "box", None)]
    write("product_pages", [{"page_id": 1, "version": 1, "createdAt": "2024-01-01T00:00:00+0200", "products": [
        {"idProduct": i, "name": n, "idExpansion": 70, "idMetacard": m} for i, n, m in products]}])
    found = market.match_cards_to_products(spark, root, f"{root}/patches")
    # Fox has two candidates, newt none, the twins share one, one product is taken and the box isn't a card.
    assert [tuple(r) for r in found.collect()] == [(1, 11)]
    patch = spark.read.parquet(f"{root}/patches").first()
    assert patch["patch_id"] == 1 and json.loads(patch["row_json"]) == {"id": 1, "cardmarket_id": 11}
