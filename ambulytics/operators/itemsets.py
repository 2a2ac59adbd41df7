"""Frequent itemset mining with a per-group minimum support."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.operators.skew import repartition_evenly
from ambulytics.sources.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, max_size: int, min_baskets: int, one_in: int
) -> DataFrame:
    """Find each group's frequent itemsets of up to ``max_size`` items.

    ``basket_items`` has the non-null columns ``group``, ``basket`` and ``item``. An itemset is frequent
    if it appears in at least ``min_baskets`` of its group's baskets and has a support of at least
    ``1 / one_in``. The result has ``group``, the sorted ``items``, the number of ``baskets`` containing
    them, and ``group_baskets``.

    Each pass extends only the frequent itemsets, by one item. A group's number of frequent items is at
    most ``one_in`` times its mean basket size, and infrequent items are dropped before baskets are
    collected into arrays, so even a basket with a third of all rows stays small.
    """
    basket_items = materialize(
        basket_items.select("group", "basket", "item").distinct()
    )
    group_sizes = basket_items.groupBy("group").agg(
        F.count_distinct("basket").alias("group_baskets")
    )
    is_frequent = (F.col("baskets") >= min_baskets) & (
        F.col("baskets") * one_in >= F.col("group_baskets")
    )
    frequent_items = materialize(
        basket_items.groupBy("group", "item")
        .agg(F.count("*").alias("baskets"))
        .join(group_sizes, "group")
        .filter(is_frequent)
        .withColumn(
            "code", F.row_number().over(Window.partitionBy("group").orderBy("item"))
        )
    )
    # Each row represents ``weight`` identical baskets containing the itemset ``codes``, followed by ``rest``.
    candidates = _extend_itemsets(
        materialize(_count_distinct_baskets(basket_items, frequent_items))
    )
    grain = ["group", "group_baskets", "codes"]
    itemsets_by_size = [
        frequent_items.withColumn("codes", F.array("code")).select(*grain, "baskets")
    ]
    for _ in range(max_size - 1):
        candidates = _extend_itemsets(candidates)
        support_counts = candidates.groupBy(*grain).agg(
            F.sum("weight").alias("baskets")
        )
        itemsets_by_size.append(materialize(support_counts.filter(is_frequent)))
        candidates = candidates.join(itemsets_by_size[-1], grain, "left_semi")
    item_lookup = frequent_items.groupBy("group").agg(
        F.sort_array(F.collect_list("item")).alias("menu")
    )
    decoded_items = F.transform("codes", lambda code: F.element_at("menu", code))
    return (
        reduce(DataFrame.union, itemsets_by_size)
        .join(item_lookup, "group")
        .select("group", decoded_items.alias("items"), "baskets", "group_baskets")
    )


def _count_distinct_baskets(
    basket_items: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    """Encode baskets with two or more frequent items as sorted codes and count identical baskets."""
    baskets = (
        basket_items.join(frequent_items, ["group", "item"])
        .groupBy("group", "group_baskets", "basket")
        .agg(F.sort_array(F.collect_list("code")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("group", "group_baskets", "rest")
        .agg(F.count("*").alias("weight"))
    )
    return repartition_evenly(baskets).withColumn("codes", F.array().cast("array<int>"))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one item, producing a row for every remaining item in its basket."""
    return (
        itemsets.select("*", F.posexplode("rest").alias("position", "code"))
        .withColumn("codes", F.array_append("codes", F.col("code")))
        .withColumn("rest", F.slice("rest", F.col("position") + 2, F.size("rest")))
        .drop("position", "code")
    )
