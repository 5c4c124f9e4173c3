"""Price alerts of a stream against a plain loop, for pages in any order, and the exported feed read back."""

import os
import random
from decimal import Decimal

from cardmill import schemas
from cardmill.jobs.export import export_content_feed
from cardmill.sources.feeds import read_content_feed
from cardmill.streaming.jobs import price_alerts, price_series, stream_alert_folder


def test_alerts_do_not_depend_on_arrival(spark, tmp_path):
    rng = random.Random(9)
    pages, latest = [], {}
    for page in range(60):
        version = rng.randrange(1, 25)
        products = [(rng.choice([None, 1, 2, 3]), rng.choice([None, 0.0, 10.0, 11.99, 12.0, 14.4, 8.0, 10.005])) for _ in range(4)]
        pages.append({"page_id": page, "version": version, "products": [{"idProduct": p, "trend": t} for p, t in products]})
        latest |= {(p, version): (page, i, t) for i, (p, t) in enumerate(products) if p}
    want, reference = set(), {}
    for (p, version), (_, _, trend) in sorted(latest.items()):
        if trend is None:
            continue
        now = Decimal(repr(trend)).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        old = reference.setdefault(p, now)
        if now != old and abs(now - old) >= old * Decimal("0.2"):
            want.add((p, version, old, now))
            reference[p] = now
    assert len(want) > 10
    rng.shuffle(pages)
    for part in range(3):
        spark.createDataFrame(pages[part::3], schemas.PRICE_PAGES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    for _ in range(2):  # a restart on a drained stream changes nothing
        folder = stream_alert_folder(spark, f"{tmp_path}/in", f"{tmp_path}/work")
        assert sorted(tuple(r) for r in spark.read.parquet(f"{folder}/alerts").collect()) == sorted(want)


def test_alerts_move_the_prices_once(spark, capsys):
    entries = spark.createDataFrame([(1, 1, 1, 1, Decimal(1))], "id_product long, version long, page_id long, position int, trend decimal(12,2)")
    price_alerts(price_series(entries), 0.2).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_exported_documents_read_back_as_the_same_cards(spark, data_root, tmp_path):
    cards = export_content_feed(spark, os.path.join(data_root, "odd"), f"{tmp_path}/out")
    docs = spark.read.schema(schemas.CONTENT_DOCS).json(f"{tmp_path}/out/documents")
    shared = ["set_name", "riot_id", "collector_number", "name", "rarity", "type_text", "domain_text", "artist_text", "energy", "might", "cost", "power",
              "img", "thumbnail", "description", "flavor_text", "tags", "keywords"]
    stored = spark.read.parquet(f"{tmp_path}/out/cards").orderBy("set_id", "position")
    assert [tuple(r) for r in read_content_feed(docs).orderBy("seq").select(shared).collect()] == [tuple(r) for r in stored.select(shared).collect()]
    assert cards.count() == stored.count() > 0
