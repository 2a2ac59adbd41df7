"""Recommend additional orders while a provider fills in an order set.

The model trains on all orders, with no minimum support. Its tables stay sparse because they store only
observed combinations. Results match exhaustively scoring every order in the encounter's protocol, but
candidates are pruned: the most likely are scored first, then only those that could still outrank them.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.clinic import EXTRACT_DATE, fiscal_year_start
from ambulytics.functions.columns import default_if_null
from ambulytics.functions.numbers import from_log_odds, log_odds
from ambulytics.functions.windows import partition_total
from ambulytics.operators.ranking import top_per_key
from ambulytics.operators.skew import HotKeys, skew_join, repartition_evenly
from ambulytics.reports.order_sets import build_order_baskets
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table

# Smoothing strength: the weight, in encounters, of the protocol's base rate as a prior.
_PRIOR_ENCOUNTERS = 20
# A standing encounter accumulates orders from many visits. Baskets are split into chunks of about this size
# and each order is joined to every chunk, spreading the pairs across tasks. This does not affect any count.
_ORDERS_PER_CHUNK = 24
# Relative tolerance on the score threshold, so that floating-point rounding does not prune tied orders.
_SCORE_TOLERANCE = 1e-9

_BASKET_KEYS = ["group", "basket"]
_ANTECEDENT_KEYS = ["group", "given"]
_PROVIDER_KEYS = ["group", "auth_prov_id"]
_QUERY_COLUMNS = [*_BASKET_KEYS, "auth_prov_id", "size", "uses"]


def suggest_orders(
    past_orders: DataFrame, current_orders: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top ``count`` orders not yet placed for each encounter and protocol in ``current_orders``.

    An order's probability starts from the provider's own ordering rate, smoothed towards the
    protocol's base rate in ``past_orders``. Each order already placed then shifts the log-odds by the
    strength of their association, if the two ever co-occurred. ``score`` is the resulting probability.
    Protocols with no history are trained on their current orders.
    """
    current_items = _get_basket_items(build_order_baskets(current_orders))
    training_items = _get_basket_items(build_order_baskets(past_orders))
    training_items = training_items.unionByName(
        current_items.join(
            training_items.select("group").distinct(), "group", "left_anti"
        )
    )
    rates = materialize(_compute_base_rates(training_items))
    provider_rates = materialize(_compute_provider_rates(training_items, rates))
    associations = materialize(
        _compute_associations(
            _count_cooccurrences(training_items, current_items), rates
        )
    )

    provider_usage = provider_rates.select(*_PROVIDER_KEYS, "uses").distinct()
    baskets = skew_join(
        current_items.filter("is_first"), provider_usage, _PROVIDER_KEYS, "left"
    )
    queries = materialize(baskets.select(_QUERY_COLUMNS).fillna({"uses": 0}))
    score = partial(
        _score_candidates,
        lots=_chunk_baskets(current_items),
        rates=rates,
        habits=provider_rates,
        partners=associations,
    )
    top_k = partial(
        top_per_key,
        keys=_BASKET_KEYS,
        order=[F.desc("score"), "item"],
        count=count,
        rank="rank",
    )

    seed_count = F.col("size") + count
    seeds = [
        _join_top_k(queries, rates, ["group"], seed_count),
        _join_top_k(queries, provider_rates, _PROVIDER_KEYS, seed_count),
    ]
    seed_scores = materialize(score(seeds, [current_items]))
    thresholds = (
        top_k(seed_scores)
        .groupBy(_QUERY_COLUMNS)
        .agg((F.min("score") * (1 - _SCORE_TOLERANCE)).alias("bar"))
    )
    extra_scores = score(
        _find_threshold_candidates(
            thresholds, current_items, rates, provider_rates, associations
        ),
        [current_items, seed_scores],
    )
    return top_k(seed_scores.unionByName(extra_scores)).select(
        F.col("basket").alias("pat_enc_csn_id"),
        F.col("group").alias("protocol_name"),
        "auth_prov_id",
        F.col("rank").alias("suggestion_rank"),
        F.col("item").alias("order_description"),
        "score",
    )


def split_by_date(orders: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split orders into those before ``cutoff`` and those on or after it.

    An undated order goes in the same split as its encounter's latest order.
    """
    encounter_key = "pat_enc_csn_id"
    order_date = F.col("order_date")
    latest_dates = (
        orders.filter(order_date >= cutoff)
        .groupBy(encounter_key)
        .agg(F.max(order_date).alias("order_date"))
    )
    undated = skew_join(
        orders.filter(order_date.isNull()).drop("order_date"),
        latest_dates,
        [encounter_key],
        "left",
    )
    imputed = orders.filter(order_date.isNotNull()).unionByName(undated)
    return imputed.filter(order_date.isNull() | (order_date < cutoff)), imputed.filter(
        order_date >= cutoff
    )


def _smoothed_rate(successes: Column, trials: Column, prior: Column) -> Column:
    return (successes + _PRIOR_ENCOUNTERS * prior) / (trials + _PRIOR_ENCOUNTERS)


def _get_basket_items(orders: DataFrame) -> DataFrame:
    """Return each basket's distinct items with its provider, its ``size`` and an ``is_first`` flag."""
    provider = F.min("auth_prov_id").alias("auth_prov_id")
    items = materialize(orders.groupBy(*_BASKET_KEYS, "item").agg(provider))
    baskets = items.groupBy(_BASKET_KEYS).agg(
        provider, F.count("*").alias("size"), F.min("item").alias("first")
    )
    basket_items = skew_join(items.drop("auth_prov_id"), baskets, _BASKET_KEYS)
    return materialize(
        basket_items.withColumn("is_first", F.col("item") == F.col("first")).drop(
            "first"
        )
    )


def _score_candidates(
    candidates: Sequence[DataFrame],
    excluded: Sequence[DataFrame],
    lots: DataFrame,
    rates: DataFrame,
    habits: DataFrame,
    partners: DataFrame,
) -> DataFrame:
    """Compute the ``score`` of each basket's candidate items, skipping those in ``excluded``.

    ``lots`` holds the basket chunks, ``rates`` the base rates, ``habits`` the provider rates and
    ``partners`` the item associations.
    """
    item_keys = [*_BASKET_KEYS, "item"]
    items = reduce(
        DataFrame.union, [df.select(*_QUERY_COLUMNS, "item") for df in candidates]
    )
    excluded_items = reduce(DataFrame.union, [df.select(item_keys) for df in excluded])
    items = materialize(
        items.join(
            excluded_items.hint("shuffle_hash"), item_keys, "left_anti"
        ).distinct()
    )
    for lookup, keys, value_col in (
        (rates, ["group", "item"], "rate"),
        (habits, [*_PROVIDER_KEYS, "item"], "placed"),
    ):
        items = skew_join(items, lookup.select(*keys, value_col), keys, "left")
    provider_rate = _smoothed_rate(
        default_if_null("placed"), F.col("uses"), F.col("rate")
    )
    items = materialize(
        items.select(*_QUERY_COLUMNS, "item", provider_rate.alias("habit"))
    )
    # Orders in a basket are correlated, so dampen the sum of their log-odds shifts.
    score = from_log_odds(
        log_odds("habit") + default_if_null(F.sum("shift")) / F.sqrt("size")
    )
    return (
        _join_basket_chunks(items, lots)
        .withColumn("given", F.explode("items"))
        .join(partners.drop("rate"), [*_ANTECEDENT_KEYS, "item"], "left")
        .groupBy(items.columns)
        .agg(score.alias("score"))
        .drop("habit")
    )


def _find_threshold_candidates(
    thresholds: DataFrame,
    current_items: DataFrame,
    rates: DataFrame,
    habits: DataFrame,
    partners: DataFrame,
) -> list[DataFrame]:
    """Return DataFrames whose union covers every item that could reach its basket's score threshold, ``bar``.

    The maximum shifts of the basket's orders together bound any item's gain, so an item needs an unshifted
    probability of at least ``least``. For items the provider never ordered, that probability is a fixed
    fraction of the base rate. An item with no positive shift from the basket must reach the threshold unshifted.
    """
    positive_pairs = materialize(
        partners.filter("shift > 0").withColumn(
            "rank", _rank(_ANTECEDENT_KEYS, F.col("rate"))
        )
    )
    antecedents = current_items.select(*_BASKET_KEYS, F.col("item").alias("given"))
    max_shifts = positive_pairs.groupBy(_ANTECEDENT_KEYS).agg(
        F.max("shift").alias("shift")
    )
    shift_bounds = (
        skew_join(antecedents, max_shifts, _ANTECEDENT_KEYS)
        .groupBy(_BASKET_KEYS)
        .agg(F.sum("shift").alias("lift"))
    )
    min_probability = default_if_null(
        from_log_odds(log_odds("bar") - default_if_null("lift") / F.sqrt("size"))
    )
    queries = materialize(
        thresholds.join(shift_bounds, _BASKET_KEYS, "left").select(
            *_QUERY_COLUMNS, "bar", min_probability.alias("least")
        )
    )
    prior_weight = _smoothed_rate(F.lit(0), F.col("uses"), F.lit(1))
    return [
        _join_above_threshold(queries, habits, _PROVIDER_KEYS, "habit", F.col("least")),
        _join_above_threshold(
            materialize(antecedents.join(queries, _BASKET_KEYS)),
            positive_pairs,
            _ANTECEDENT_KEYS,
            "rate",
            F.col("least") / prior_weight,
        ),
        _join_above_threshold(
            queries, rates, ["group"], "rate", F.col("bar") / prior_weight
        ),
    ]


def _count_item_usage(basket_items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the baskets per key and item (``placed``) and the total baskets per key (``uses``)."""
    return (
        basket_items.groupBy(*keys, "item")
        .agg(F.count("*").alias("placed"), F.count_if("is_first").alias("uses"))
        .withColumn("uses", partition_total("uses", keys))
    )


def _rank(keys: Sequence[str], order_by: Column) -> Column:
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(order_by), "item")
    )


def _compute_base_rates(basket_items: DataFrame) -> DataFrame:
    rate = F.col("placed") / (F.col("uses") + 1)
    rates = _count_item_usage(basket_items, ["group"]).withColumns(
        {"rate": rate, "rank": _rank(["group"], rate)}
    )
    return rates.withColumnRenamed("placed", "baskets")


def _compute_provider_rates(basket_items: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each provider's smoothed, unshifted rate per item (``habit``) and ``rank`` items by it."""
    counts = materialize(_count_item_usage(basket_items, _PROVIDER_KEYS))
    with_base_rates = skew_join(
        counts, rates.select("group", "item", "rate"), ["group", "item"]
    )
    provider_rate = _smoothed_rate(F.col("placed"), F.col("uses"), F.col("rate"))
    return with_base_rates.withColumns(
        {"habit": provider_rate, "rank": _rank(_PROVIDER_KEYS, provider_rate)}
    ).drop("rate")


def _chunk_baskets(basket_items: DataFrame) -> DataFrame:
    """Hash each basket's ``items`` into chunks, returning one row per basket and chunk ID (``lot``)."""
    chunk_id = F.pmod(
        F.xxhash64("basket", "item"), F.ceil(F.col("size") / _ORDERS_PER_CHUNK)
    ).alias("lot")
    return materialize(
        basket_items.groupBy(*_BASKET_KEYS, chunk_id).agg(
            F.collect_list("item").alias("items")
        )
    )


def _join_basket_chunks(df: DataFrame, lots: DataFrame) -> DataFrame:
    """Join each row to every chunk of its basket, adding that chunk's ``items``."""
    chunk_ids = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("size") / _ORDERS_PER_CHUNK) - 1)
    )
    exploded = df.withColumn("lot", chunk_ids)
    return HotKeys(exploded, [*_BASKET_KEYS, "lot"]).join(
        repartition_evenly(exploded), lots
    )


def _count_cooccurrences(
    basket_items: DataFrame, current_items: DataFrame
) -> DataFrame:
    """Count the baskets containing each (``given``, ``item``) pair, for antecedents in ``current_items``."""
    distinct_items = current_items.select("group", "item").distinct()
    antecedents = materialize(
        skew_join(basket_items, distinct_items, distinct_items.columns, "left_semi")
    )
    return materialize(
        _join_basket_chunks(
            antecedents.select(*_BASKET_KEYS, "size", F.col("item").alias("given")),
            _chunk_baskets(basket_items),
        )
        .select(
            *_ANTECEDENT_KEYS,
            F.explode(F.array_remove("items", F.col("given"))).alias("item")
        )
        .groupBy(*_ANTECEDENT_KEYS, "item")
        .count()
    )


def _compute_associations(pairs: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the item's base ``rate`` and log-odds ``shift`` for each (``given``, ``item``) pair."""
    antecedent_counts = rates.select("group", F.col("item").alias("given"), "baskets")
    pairs = skew_join(pairs, antecedent_counts, _ANTECEDENT_KEYS)
    pairs = skew_join(pairs, rates.select("group", "item", "rate"), ["group", "item"])
    shift = log_odds(
        _smoothed_rate(F.col("count"), F.col("baskets"), F.col("rate"))
    ) - log_odds("rate")
    return pairs.select("group", "given", "item", "rate", shift.alias("shift"))


def _join_top_k(
    queries: DataFrame, ranked: DataFrame, keys: Sequence[str], count: Column
) -> DataFrame:
    """Join each query row to the top ``count`` rows of ``ranked`` for its key."""
    ranks = queries.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), count.cast("int")))
    )
    return skew_join(ranks, ranked.drop("uses"), [*keys, "rank"])


def _join_above_threshold(
    queries: DataFrame,
    ranked: DataFrame,
    keys: Sequence[str],
    value_col: str,
    threshold: Column,
) -> DataFrame:
    """Join each query row to its key's rows, ranked by ``value_col``, that meet its ``threshold``.

    As in exponential search, the values at ranks 1, 2, 4, 8 and so on bound how many rows to join, so
    at most twice the matching rows are read.
    """
    rank_samples = (
        ranked.filter(F.bit_count("rank") == 1)
        .groupBy(*keys)
        .agg(F.collect_list(value_col).alias("rungs"))
    )
    depth = 2 ** F.size(F.filter("rungs", lambda value: value >= threshold)) - 1
    bounded_queries = materialize(
        skew_join(queries, rank_samples, keys)
        .withColumn("depth", depth)
        .filter("depth > 0")
        .drop("rungs")
    )
    return _join_top_k(bounded_queries, ranked, keys, F.col("depth")).filter(
        F.col(value_col) >= threshold
    )


def run_order_suggestions(
    spark: SparkSession, warehouse: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Train on past fiscal years and suggest orders for the order sets used in the current one."""
    orders = read_table(spark, warehouse, "order_activations")
    return suggest_orders(*split_by_date(orders, fiscal_year_start(as_of)))
