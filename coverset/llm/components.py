"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverset.session import stored


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b), label being the smallest node it reaches.

    Each round gives a node the smallest label among its neighbours.  All nodes that shared a label then
    follow whichever of them found the smallest, and take that label's own, so groups merge as wholes and
    the rounds needed grow with the logarithm of the longest chain.  Adaptive execution splits the joins
    on hubs.  Each round is written as Parquet, so that the next one is planned from the
    size of its files; a checkpoint would keep the estimate for its joins, a number whose digits triple
    with every round and in the end fill the driver's memory.  Labels and links are joined by sorting: they
    grow with the corpus, and a table that is broadcast has to fit the driver's memory first.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label"))
    labels = stored(labels, "component-labels")
    while True:
        heard = both.join(labels.hint("merge"), both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("heard"))
        lower = labels.join(heard.hint("merge"), labels["node"] == heard["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "heard").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("next")).union(
            lower.select("old", "label")).groupBy("label").agg(F.min("next").alias("next"))
        now = stored(lower.join(onward.hint("merge"), "label").select(
            "node", F.least("label", "next").alias("label"), (F.least("label", "next") != F.col("old")).alias("changed")),
            "component-labels")
        labels = now.select("node", "label")
        if now.where("changed").isEmpty():
            return labels
