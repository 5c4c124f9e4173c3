"""Laws of the card load: one batch, committed batches, a stream and a full as-of agree."""

import os
import tempfile

from cardmill.jobs import catalog
from compare import multiset


def test_ids_do_not_depend_on_partitioning(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    a = multiset(catalog.assign_card_ids(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = multiset(catalog.assign_card_ids(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b
