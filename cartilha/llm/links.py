"""Connected components of links, computed where the links lie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """id and component_id (the smallest id reachable) for every id in ``links`` (a, b).

    Each round every id takes the smallest label among its neighbours and then
    that label's own label, so long chains shrink quickly.  Labels are written
    after each round; no group of neighbours is ever gathered in one place.
    """
    pairs = links.select("a", "b").where("a <> b")
    both = stored(pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("label")).select(F.col("a").alias("id"), F.least("a", "label").alias("label")), "labels")
    while True:
        offered = both.join(labels.select(F.col("id").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("offered"))
        taken = labels.join(offered, labels.id == offered.a).select("id", "label", F.least("label", "offered").alias("next"))
        further = labels.select(F.col("id").alias("next"), F.col("label").alias("further"))
        moved = stored(taken.join(further, "next").select("id", F.col("label").alias("before"), F.least("next", "further").alias("label")), "labels")
        labels = moved.select("id", "label")
        if moved.where("before <> label").isEmpty():
            return labels.select("id", F.col("label").alias("component_id"))
