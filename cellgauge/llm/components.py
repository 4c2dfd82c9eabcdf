"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from cellgauge.llm.staging import staged


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its connected component, returned as ``root``.

    Input edges must point from a ``node`` to a smaller ``root``. The minimum node itself gets no
    output row. The number of iterations is logarithmic in the component diameter. Neighbours are
    only aggregated and joined, never collected into adjacency lists.
    """
    node = col("node")
    root = col("root")
    min_node = col("lowest")
    while True:
        edges = staged(edges.filter(node != root).distinct(), "edges")
        symmetric_edges = edges.union(edges.select(root, node))
        node_stats = symmetric_edges.groupBy(node).agg(
            least(F.min(root), node).alias("lowest"), count("*").alias("neighbours")
        )
        if node_stats.filter((min_node < node) & (col("neighbours") > 1)).count() == 0:
            return edges
        # Link larger neighbours (large-star), then smaller ones (small-star), to the local minimum.
        large_star = symmetric_edges.filter(root > node).join(node_stats, "node")
        large_star = large_star.select(root.alias("node"), min_node.alias("root"))
        min_roots = large_star.groupBy(node).agg(F.min(root).alias("lowest"))
        edges = min_roots.union(
            large_star.join(min_roots, "node").select(root, min_node)
        ).toDF("node", "root")
