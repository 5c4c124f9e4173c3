"""Runs of missed price snapshots, found within one row per product."""

from cardmill import schemas
from cardmill.jobs.curation import price_snapshot_gaps


def _page(entry, version, day, products):
    fields = [f.name for f in entry.fields]
    created = f"2026-03-{day:02d}T07:00:00+0200" if day else "unknown"
    return (version, version, created, [tuple(p if f == "idProduct" else None for f in fields) for p in products])


def test_runs_of_missed_snapshots(spark, tmp_path):
    lists = [_page(schemas.PRODUCT_ENTRY, 1, 1, [7, 8, 9, None]), _page(schemas.PRODUCT_ENTRY, 2, 6, [7, 9])]
    priced = {11: [7, 8], 12: [8], 13: [8, 8], 14: [7, 8], 15: [7], 16: [None], 17: [7]}
    prices = [_page(schemas.PRICE_ENTRY, v, v - 10 if v != 13 else 0, ids) for v, ids in priced.items()]
    spark.createDataFrame(lists, schemas.PRODUCT_PAGES).write.parquet(f"{tmp_path}/product_pages.parquet")
    spark.createDataFrame(prices, schemas.PRICE_PAGES).write.parquet(f"{tmp_path}/price_pages.parquet")
    found = price_snapshot_gaps(spark, str(tmp_path))
    # Snapshot 13 has no time and is left out; the second list, without product 8, is in force from snapshot 16 on.
    assert sorted(map(tuple, found.collect())) == [(7, 12, 12, 1, False), (7, 16, 16, 1, False), (8, 15, 15, 1, False)]
    # Lists hold for many snapshots, so they never become rows per product and snapshot to be ordered.
    assert "windowspecdefinition(id_product" not in found._jdf.queryExecution().optimizedPlan().toString()
