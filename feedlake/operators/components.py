"""Connected components of rows linked by shared key values.

Rows and key values form a bipartite graph. Each round, every key takes the smallest
label of its rows, every row the smallest label of its keys, and then the label of its
label (pointer jumping); the labels settle on the smallest row id of each component. Both steps are aggregations with map-side partial
aggregation, so a key shared by a huge number of rows costs one row per task. Lineage
is cut with ``checkpoint()`` in the session's checkpoint folder after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.hot_keys import join_per_key
from feedlake.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Given (node, key) links with a BIGINT ``node``, return (node, component) where component is
    the smallest node linked to it through any chain of shared keys. Runs until no label changes."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct().checkpoint()
    labels = links.select("n").distinct().withColumn("label", F.col("n"))
    while True:
        key_labels = links.join(labels, "n").groupBy("k").agg(F.min("label").alias("klabel"))
        proposed = join_per_key(links, key_labels, ["k"], by=["n"]).groupBy("n").agg(F.min("klabel").alias("new"))
        step = labels.join(proposed, "n", "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("new"), F.col("label"))).alias("label")
        )
        # Pointer jumping: a node also takes its label's label, which is never larger and lies in
        # the same component, so a long chain settles in logarithmic rather than linear rounds.
        parent = step.select(F.col("n").alias("label"), F.col("label").alias("plabel"))
        jumped = join_per_key(step, parent, ["label"], by=["n"], how="left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label"))).alias("label")
        )
        old = labels.select("n", F.col("label").alias("_old"))
        updated = jumped.join(old, "n").select("n", "label", (F.col("label") < F.col("_old")).alias("_changed")).checkpoint()
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.select("n", "label")
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
