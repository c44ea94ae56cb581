"""Connected components of occupation codes linked by crosswalk rows.

Codes are nodes; every crosswalk row links the codes it holds. Each node's
label is repeatedly replaced by the smallest label near it until no label
changes. The edges and each round's labels are written to the shared folder, so
a round starts from saved data and the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.sources.storage import saved


def _edges(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Undirected edges from each code of a row to the smallest code of the row
    (a star per row keeps the edge count linear in the row width)."""
    codes = F.array_compact(F.array(*cols))
    star = (rows.select(codes.alias("codes")).where(F.size("codes") > 0)
            .select(F.array_min("codes").alias("hub"), F.explode("codes").alias("code")))
    return (star.select(F.col("hub").alias("src"), F.col("code").alias("dst"))
            .union(star.select(F.col("code").alias("src"), F.col("hub").alias("dst")))
            .distinct())


def connected_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node of each node's component, for edges
    ``(src, dst)`` that hold both directions.

    Each round gives every node the smallest label among its own and its
    neighbours', then replaces that label by its own label, so rounds grow with
    the logarithm of the longest path. They end when no label changes.
    """
    edges = saved(edges, "closure")
    labels = saved(edges.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("label"))
                   .withColumnRenamed("src", "node"), "closure")
    while True:
        offers = (edges.join(labels.withColumnRenamed("node", "dst"), "dst")
                  .select(F.col("src").alias("node"), "label"))
        least = labels.union(offers).groupBy("node").agg(F.min("label").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
        old = labels.select("node", F.col("label").alias("old"))
        new = saved(least.join(above, "label").join(old, "node")
                    .select("node", F.least("label", "top").alias("label"), "old"), "closure")
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def occupation_code_closure(hybrid: DataFrame, legacy: DataFrame) -> DataFrame:
    """For every hybrid code, every code in its connected component."""
    edges = _edges(hybrid, ["oes19", "oes18", "soc10"]).union(
        _edges(legacy, ["oes10", "soc10", "soc00"])).distinct()
    labels = connected_labels(edges)
    targets = (hybrid.where(F.col("oes19").isNotNull()).select(F.col("oes19").alias("node")).distinct()
               .join(labels, "node").select(F.col("node").alias("target"), "label"))
    return targets.join(labels, "label").select("target", F.col("node").alias("occ_code"))
