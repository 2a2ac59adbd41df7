"""Probabilistic record linkage to find duplicate patient records that have not been merged.

Pairs are scored with the Fellegi-Sunter model (1969). Each field's agreement is weighted by how much
more often it occurs among merged records than among non-matches. A term-frequency adjustment gives
less weight to agreement on common names.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.functions.columns import all_not_null
from ambulytics.functions.numbers import from_log_odds
from ambulytics.operators.graphs import connected_components
from ambulytics.operators.ranking import last_per_key, top_per_key
from ambulytics.operators.skew import skew_join, repartition_evenly
from ambulytics.reports.networks import get_merge_links
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table

SAME, CLOSE, DIFFERENT, UNKNOWN = LEVELS = range(4)

_DOB_TOLERANCE_DAYS = 14
_NON_MATCHES_PER_SAMPLE = 16


def link_duplicate_patients(patient_df: DataFrame) -> DataFrame:
    """Return each record's best match among unmerged records with a similar name and birth date.

    Names may differ by one typo. Dates may differ in one component or by a few days, or be missing.
    Ties are broken by the smallest MRN. The output therefore never has more pairs than there are
    records, even if they all share a placeholder name.
    """
    links_df = materialize(get_merge_links(patient_df))
    records_df = materialize(_prepare_records(patient_df, links_df))
    count = records_df.count()
    weights = _estimate_field_weights(
        _get_merged_pairs(records_df, links_df),
        _sample_non_match_pairs(records_df, count),
    )
    # The prior assumes about as many undetected duplicates as have already been merged.
    prior = math.log((links_df.count() + 1) / max(count * (count - 1) / 2, 1))
    candidates_df = _candidate_pairs(records_df).withColumn(
        "match_weight", _match_weight(weights, count)
    )
    scored_df = (
        top_per_key(candidates_df, ["a"], [F.desc("match_weight"), "b"], 1, "rank")
        .select(
            F.least("a", "b").alias("a"),
            F.greatest("a", "b").alias("b"),
            "match_weight",
        )
        .select(
            *[
                F.col(f"{side}.{column}").alias(f"{column}_{side}")
                for column in ("mrn", "patient_name", "birth_date")
                for side in "ab"
            ],
            "match_weight",
        )
    )
    deduplicated_df = last_per_key(
        scored_df, ["mrn_a", "mrn_b"], ["match_weight", *scored_df.columns[2:-1]]
    )
    probability = from_log_odds(F.col("match_weight") + prior)
    return deduplicated_df.select(
        *scored_df.columns, probability.alias("match_probability")
    )


def _match_weight(weights: dict[str, list[float]], count: int) -> Column:
    """Return a pair's log-likelihood ratio, adjusted for its name's frequency relative to a typical name."""
    base_weight = sum(
        F.get(F.lit(weights[field]), level)
        for field, level in _agreement_levels().items()
    )
    expected_count = count / math.exp(
        weights["surname"][SAME] + weights["given_name"][SAME]
    )
    count_in_pair = F.when(F.col("a.name") == F.col("b.name"), 2).otherwise(1)
    other_count = F.greatest("a.namesakes", "b.namesakes") - count_in_pair
    return base_weight - F.log((other_count + 1) / (expected_count + 1))


def _prepare_records(patient_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return a ``record`` struct per distinct record with a name. Merged records share a ``person`` ID."""
    name = F.regexp_replace(F.lower("patient_name"), r"[^\p{L}\p{N},]", "")
    normalized_df = materialize(
        patient_df.filter(all_not_null("mrn") & name.rlike("[^,]"))
        .groupBy("mrn", name.alias("name"), "birth_date")
        .agg(F.min("patient_name").alias("patient_name"))
        .join(
            connected_components(links_df).withColumnRenamed("node", "mrn"),
            "mrn",
            "left",
        )
        .withColumn("person", F.coalesce("component", "mrn"))
    )
    name_counts_df = normalized_df.groupBy("name").agg(F.count("*").alias("namesakes"))
    record = F.struct(
        "mrn", "name", "birth_date", "patient_name", "person", "namesakes"
    )
    return skew_join(normalized_df, name_counts_df, ["name"]).select(
        record.alias("record")
    )


def _get_merged_pairs(records_df: DataFrame, links_df: DataFrame) -> DataFrame:
    by_mrn_df = records_df.groupBy("record.mrn").agg(F.min("record"))
    return (
        links_df.select("a", "b")
        .toDF("mrn_a", "mrn_b")
        .join(by_mrn_df.toDF("mrn_a", "a"), "mrn_a")
        .join(by_mrn_df.toDF("mrn_b", "b"), "mrn_b")
    )


def _sample_non_match_pairs(records_df: DataFrame, count: int) -> DataFrame:
    """Sample non-matches by pairing each record with its predecessor in the same hash bucket."""
    record_hash = F.xxhash64("record")
    window = Window.partitionBy(
        F.pmod(record_hash, count // _NON_MATCHES_PER_SAMPLE + 1)
    ).orderBy(record_hash)
    pairs_df = records_df.select(
        F.col("record").alias("a"), F.lag("record").over(window).alias("b")
    )
    return pairs_df.filter(F.col("a.person") != F.col("b.person"))


def _candidate_pairs(records_df: DataFrame) -> DataFrame:
    """Pair each record ``a`` with a bounded number of candidates ``b`` per name, including its best match."""
    keyed_df = records_df.select(
        "record", "record.name", F.col("record.birth_date").alias("born")
    )
    similar_names_df = materialize(
        _find_similar_names(keyed_df.groupBy("name").count())
    )
    queries_df = materialize(
        skew_join(keyed_df.toDF("a", "name_a", "born"), similar_names_df, ["name_a"])
    )
    # Name similarity is symmetric, so only query records can be match targets.
    targets_df = queries_df.select("a", "name_a", "born").toDF("b", "name_b", "born")
    top_targets_df = materialize(
        _get_top_two_candidates(targets_df, ["name_b", "born"])
    )

    # For a given name, all dates with the same masked key score equally, except an exact match, which
    # scores at least as well. All dates also score equally for a query with no birth date. A date bucket
    # mixes dates inside and outside the tolerance, so it keeps the top candidates for each day.
    birth_date = F.col("born")
    wildcard_key = F.lit("anyone")
    null_date_key = F.lit("undated")
    masked_df = top_targets_df.withColumn(
        "key",
        F.explode(
            F.array_compact(F.array(*_masked_date_keys(birth_date), wildcard_key))
        ),
    )
    bucketed_df = top_targets_df.select(
        "name_b",
        F.coalesce(_date_bucket_key(birth_date), null_date_key).alias("key"),
        "b",
    )
    candidates_df = materialize(
        _get_top_two_candidates(masked_df, ["name_b", "key"]).unionByName(bucketed_df)
    )

    bucket_keys = [
        _date_bucket_key(birth_date, shift)
        for shift in (-_DOB_TOLERANCE_DAYS, _DOB_TOLERANCE_DAYS)
    ]
    blocking_keys = F.when(birth_date.isNull(), F.array(wildcard_key)).otherwise(
        F.array(*_masked_date_keys(birth_date), *bucket_keys, null_date_key)
    )
    pairs_df = skew_join(
        queries_df.withColumn("key", F.explode(blocking_keys)),
        candidates_df,
        ["name_b", "key"],
    )
    is_dob_compatible = _agreement_levels()["birth_date"] != DIFFERENT
    return pairs_df.select("a", "b").filter(
        is_dob_compatible & (F.col("a.person") != F.col("b.person"))
    )


def _get_top_two_candidates(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's smallest record ``b`` and the smallest one belonging to a different person.

    Keeping two ensures that at least one belongs to a different person than the query record.
    """
    per_person_df = candidates_df.groupBy(*keys, "b.person").agg(F.min("b").alias("b"))
    return top_per_key(per_person_df, keys, ["b"], 2, "rank").select(*keys, "b")


def _masked_date_keys(date_col: Column) -> list[Column]:
    """Return blocking keys such that dates differing in at most one component share a key."""
    return [
        F.date_format(date_col, mask) for mask in ("y-MM-'?'", "y-'?'-dd", "'?'-MM-dd")
    ]


def _date_bucket_key(date_col: Column, shift: int = 0) -> Column:
    """Return the bucket key of the shifted date. Two buckets cover all dates within the tolerance."""
    return F.floor((F.unix_date(date_col) + shift) / (2 * _DOB_TOLERANCE_DAYS)).cast(
        "string"
    )


def _find_similar_names(names_df: DataFrame) -> DataFrame:
    """Return the pairs of names that are equal after deleting at most one character from each.

    The alphabet size bounds how many distinct names can share a deletion variant. A name is paired
    with itself only if its ``count`` is greater than one.
    """
    name = F.col("name")
    variants_df = (
        repartition_evenly(names_df.select(name))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.length(name) + 1)))
        .select(
            name, F.xxhash64(F.overlay(name, F.lit(""), F.col("cut"), 1)).alias("form")
        )
    )
    # Nearly all variants belong to one name. Compare hashes to find the rest without shuffling strings.
    flagged_df = variants_df.groupBy("form").agg(
        F.min(F.xxhash64(name)) != F.max(F.xxhash64(name))
    )
    shared_df = materialize(flagged_df.toDF("form", "is_shared").filter("is_shared"))
    variants_df = materialize(variants_df.join(shared_df, "form", "left_semi"))
    pairs_df = (
        variants_df.toDF("form", "name_a")
        .join(variants_df.toDF("form", "name_b"), "form")
        .drop("form")
    )
    typo_pairs_df = pairs_df.filter(F.col("name_a") != F.col("name_b")).distinct()
    return typo_pairs_df.union(names_df.filter(F.col("count") > 1).select(name, name))


def _agreement_levels() -> dict[str, Column]:
    """Return the agreement level between records ``a`` and ``b`` for each field."""

    def to_level(distance: Column) -> Column:
        return F.when(distance.isNull(), UNKNOWN).otherwise(
            F.least(distance, F.lit(DIFFERENT))
        )

    def name_part(side: str, position: int) -> Column:
        return F.nullif(F.get(F.split(f"{side}.name", ",", 2), position), F.lit(""))

    dob_a, dob_b = "a.birth_date", "b.birth_date"
    n_differing_parts = sum(
        (part(dob_a) != part(dob_b)).cast("int") for part in (F.year, F.month, F.day)
    )
    is_within_tolerance = F.abs(F.datediff(dob_a, dob_b)).between(
        1, _DOB_TOLERANCE_DAYS
    )
    return {
        "surname": to_level(F.levenshtein(name_part("a", 0), name_part("b", 0))),
        "given_name": to_level(F.levenshtein(name_part("a", 1), name_part("b", 1))),
        "birth_date": F.when(is_within_tolerance, CLOSE).otherwise(
            to_level(n_differing_parts)
        ),
    }


def _estimate_field_weights(
    matches_df: DataFrame, non_matches_df: DataFrame
) -> dict[str, list[float]]:
    """Estimate the log-likelihood ratio ``log(m / u)`` for each field and agreement level."""
    agreement = _agreement_levels()

    def estimate_probabilities(pairs_df: DataFrame) -> dict[str, list[float]]:
        total = F.count("*") + len(LEVELS)
        smoothed = [
            F.array(
                *[(F.count_if(F.col(field) == level) + 1) / total for level in LEVELS]
            ).alias(field)
            for field in agreement
        ]
        return pairs_df.withColumns(agreement).agg(*smoothed).first().asDict()

    m_probs = estimate_probabilities(matches_df)
    u_probs = estimate_probabilities(non_matches_df)
    weights = {
        field: [
            math.log(m_probs[field][level] / u_probs[field][level]) for level in LEVELS
        ]
        for field in agreement
    }
    # Placeholder values make exact agreement common among non-matches, but CLOSE must never outweigh SAME.
    for level_weights in weights.values():
        level_weights[CLOSE] = min(level_weights[CLOSE], level_weights[SAME])
    return weights


def run_duplicate_patient_linkage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score likely duplicates among unmerged patient records, for review."""
    return link_duplicate_patients(read_table(spark, warehouse, "patient"))
