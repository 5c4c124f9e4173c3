"""Connected components on shapes that need many steps, and the shared-folder rule."""

import pytest
from pyspark.sql import functions as F

from cardmill.operators.components import connected_components
from cardmill.session import checkpoint_root


def test_a_chain_longer_than_200_nodes_is_one_component(spark):
    chain = spark.range(0, 450).select((F.col("id") * 7919 % 1009).alias("src"),
                                       ((F.col("id") + 1) * 7919 % 1009).alias("dst"))
    nodes = chain.select(F.col("src").alias("node")).union(chain.select("dst")).union(spark.range(5000, 5002))
    got = {(r.component, r["size"]) for r in connected_components(nodes, chain).collect()}
    assert got == {(min(i * 7919 % 1009 for i in range(451)), 451), (5000, 1), (5001, 1)}


def test_text_nodes_and_no_edges(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("c", "b"), ("b", "c"), ("a", "a")], "src string, dst string")
    assert {tuple(r) for r in connected_components(nodes, edges).collect()} == {("a", "a", 1), ("b", "b", 2), ("c", "b", 2)}
    assert connected_components(nodes, edges.limit(0)).count() == 3


class _Cluster:
    """A stand-in for a session on a cluster without a shared folder."""

    class conf:
        get = staticmethod(lambda key, default=None: default)

    class sparkContext:
        master = "spark://host:7077"
        getConf = staticmethod(lambda: {})


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_Cluster)
