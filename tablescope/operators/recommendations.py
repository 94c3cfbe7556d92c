"""Rules applied: what strong association rules imply for baskets that do not hold it yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.patterns import association_rules
from tablescope.session import checkpoint_root, work_path


def implied_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """``items, recommended`` for every distinct basket: the consequents of the rules whose antecedents it holds.

    ``rules`` has ``antecedent`` and one-item ``consequent`` arrays.  A basket is only compared with the rules that
    are listed under one of its items, and a rule is listed under the item of its antecedent that the fewest baskets
    hold, so common items bring no rule with them.  Equal baskets are compared once.
    """
    distinct = baskets.select(F.array_sort("items").alias("items")).groupBy("items").agg(F.count("*").alias("times"))
    checkpoint_root(baskets.sparkSession)
    distinct = distinct.withColumn("basket", F.monotonically_increasing_id()).checkpoint()
    held = distinct.select("basket", "times", F.explode("items").alias("item"))
    use = held.groupBy("item").agg(F.sum("times").alias("uses"))
    listed = (rules.select("antecedent", "consequent", F.explode("antecedent").alias("item")).join(use, "item")
              .groupBy("antecedent", F.get("consequent", F.lit(0)).alias("implied")).agg(F.min_by("item", F.struct("uses", "item")).alias("item")))
    # Rules that start from the same items are compared with a basket together.
    listed = listed.groupBy("item", "antecedent").agg(F.collect_set("implied").alias("implied"))
    found = (held.select("basket", "item").join(listed, "item").join(distinct.select("basket", "items"), "basket")
             .filter(F.size(F.array_except("antecedent", "items")) == 0)
             .select("basket", F.explode(F.array_except("implied", "items")).alias("implied"))
             .groupBy("basket").agg(F.array_sort(F.collect_set("implied")).alias("recommended")))
    return distinct.join(found, "basket", "left").select("items", F.coalesce("recommended", F.array().cast("array<string>")).alias("recommended"))


def recommend(baskets: DataFrame, min_support: float = 0.2, min_confidence: float = 0.5) -> DataFrame:
    """``baskets`` (with distinct ``items``) and a column ``recommended``: the items that rules of this support and
    confidence, mined from the same baskets, imply and the basket lacks, sorted; empty if there is none."""
    rules = association_rules(baskets.select("items"), min_support, min_confidence).checkpoint()
    # Only items that rules speak of matter, so few different baskets are left to compare, however many there are.
    used = rules.agg(F.array_distinct(F.flatten(F.collect_list(F.concat("antecedent", "consequent")))).alias("~used"))
    cut = baskets.crossJoin(F.broadcast(used)).withColumn("~cut", F.array_sort(F.array_intersect("items", "~used"))).drop("~used")
    implied = implied_items(cut.select(F.col("~cut").alias("items")), rules).withColumnRenamed("items", "~cut")
    # Read back from files, its size is known before the join, and the baskets need no shuffle while it is small.
    path = work_path(baskets.sparkSession, "implied-items")
    implied.write.parquet(path)
    return cut.join(baskets.sparkSession.read.schema(implied.schema).parquet(path), "~cut").drop("~cut")
