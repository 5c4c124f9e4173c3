"""A stream works off many waiting files in a few micro-batches, with the same result as file by file."""

from cardmill import schemas
from cardmill.sources.catalog_io import list_folders
from cardmill.streaming.jobs import BACKLOG_BATCHES, stream_price_folder


def test_a_large_backlog_makes_larger_batches_not_more(spark, tmp_path):
    pages = [{"page_id": i, "version": i * 7 % 9, "products": [{"idProduct": i % 3, "trend": float(i)}]} for i in range(9)]
    for page in pages:
        spark.createDataFrame([page], schemas.PRICE_PAGES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    results = []
    for name, files in (("shared", None), ("single", 1)):
        newest = stream_price_folder(spark, f"{tmp_path}/in", f"{tmp_path}/{name}", files)
        results.append(sorted(map(str, spark.read.parquet(f"{newest}/latest").collect())))
    assert results[0] == results[1] and len(results[0]) == 3
    assert 1 < len(list_folders(spark, f"{tmp_path}/shared/out")) <= BACKLOG_BATCHES
    assert len(list_folders(spark, f"{tmp_path}/single/out")) == 9
