"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresheet.llm.storage import landed


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node of its component) for every node of ``links`` (``a``, ``b``).

    Each round takes the smallest label among a node's neighbours, then the label of
    that label, so long chains shorten fast. Minima are combined before they are
    shuffled, and every round is written to the shared folder.
    """
    edges = landed(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                   .distinct(), "links")
    labels = landed(edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        near = (edges.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("at"))
                .agg(F.min("label").alias("near")))
        lower = landed(labels.join(near, F.col("node") == F.col("at"))
                       .select("node", F.least("label", "near").alias("label"),
                               (F.col("near") < F.col("label")).alias("changed")), "labels")
        if not lower.where("changed").take(1):
            return labels
        roots = lower.select(F.col("node").alias("root"), F.col("label").alias("root_label"))
        labels = landed(lower.join(roots, F.col("label") == F.col("root"))
                        .select("node", F.col("root_label").alias("label")), "labels")
