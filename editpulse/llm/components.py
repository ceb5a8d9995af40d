"""Connected components of a large graph by joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tables import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (a, b), root being the smallest node it is connected to.

    Each round takes the smallest root among the neighbours and then the root's
    own root, so long chains shrink by half at least. Only the number of changed
    rows reaches the driver.
    """
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "graph_edges")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root"))
    while True:
        roots = saved(roots, "graph_roots")
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        stepped = saved(
            lower.join(above, "next").select("node", "root", F.least("next", "above").alias("next")), "graph_steps"
        )
        if stepped.where("next != root").isEmpty():
            return roots
        roots = stepped.select("node", F.col("next").alias("root"))
