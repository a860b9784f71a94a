"""Connected components of a link table, found by tasks that each see a part of the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _kept(frame: DataFrame) -> DataFrame:
    """``frame`` checkpointed, without the size estimate of its plan.

    A checkpoint hands that estimate on, and each join multiplies those of its sides. In a loop of
    joins the number soon has millions of digits, and planning takes forever.
    """
    kept, spark = frame.checkpoint()._jdf, frame.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(kept.toJavaRDD(), kept.schema()), spark)


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): label is the component's smallest node.

    Every round each node takes the smallest label around it, and then that label's own label, so
    the number of rounds grows with the logarithm of a component's width.
    """
    turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = links.select(F.inline(F.array(F.struct("a", "b"), turned))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        moved = labels.join(around, labels["node"] == around["a"]).select("node", F.col("label").alias("before"), F.least("label", "near").alias("to"))
        ahead = labels.select(F.col("node").alias("at"), F.col("label").alias("next"))
        stepped = _kept(moved.join(ahead, moved["to"] == ahead["at"]).select("node", "before", F.least("to", "next").alias("label")))
        labels = stepped.select("node", "label")
        if stepped.where("label != before").isEmpty():
            return labels
