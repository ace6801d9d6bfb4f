"""Lead identity clusters: leads linked transitively by a shared phone or e-mail.

Connected components are found with label propagation over a sparse edge
list. Each shared phone or e-mail links its leads to the group's smallest row
number (a star), never all pairs, so a front-desk phone typed in for a third
of the leads adds one edge per lead. Every round keeps, per node, the
smallest label among itself and its neighbours, then follows labels one hop
(pointer jumping), which roughly halves the remaining distance each round.
Rounds checkpoint to the shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.functions.text import strip_unicode, ten_digit_phone
from caresheet.plans.leads import latest_leads
from caresheet.session import work_root
from caresheet.sources.tables import ClinicTables

def _star_edges(nodes: DataFrame, key: str) -> DataFrame:
    """(node, centre) edges linking every node with a non-NULL ``key`` to the group's smallest node."""
    keyed = nodes.where(F.col(key).isNotNull())
    centres = keyed.groupBy(key).agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("size"))
    return (keyed.join(centres.where(F.col("size") > 1), key)
              .where(F.col("node") != F.col("centre")).select("node", "centre"))


def connected_labels(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, for every node that has an edge."""
    work_root(spark)
    both = edges.select(F.col("node").alias("src"), F.col("centre").alias("dst")).unionByName(
        edges.select(F.col("centre").alias("src"), F.col("node").alias("dst"))).distinct().checkpoint()
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("label")) \
        .withColumnRenamed("src", "node").checkpoint()
    while True:
        neighbour = (both.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "dst_label"), "dst")
                     .groupBy("src").agg(F.min("dst_label").alias("nl")).withColumnRenamed("src", "node"))
        step = (labels.join(neighbour, "node", "left")
                .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (step.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels


def identity_clusters(spark: SparkSession, leads: DataFrame) -> DataFrame:
    latest = latest_leads(leads)
    nodes = latest.select("lead_id", F.col("row_no").alias("node"),
                          ten_digit_phone("lead_phone").alias("phone"),
                          F.lower(strip_unicode("lead_email")).alias("email"))
    nodes = nodes.withColumn("email", F.when(F.col("email") != "", F.col("email")))
    edges = _star_edges(nodes, "phone").unionByName(_star_edges(nodes, "email"))
    labels = connected_labels(spark, edges)
    clustered = (nodes.join(labels, "node", "left")
                 .withColumn("cluster_id", F.coalesce("label", "node")))
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("lead_id", "cluster_id", "cluster_size")


def lead_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current leads grouped by shared phone or e-mail, transitively."""
    return identity_clusters(spark, ClinicTables(spark, source_dir).leads)
