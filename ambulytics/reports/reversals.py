"""Match reversals to the charges they cancel and identify the unreversed charge lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.clinic import deduplicate_charges
from ambulytics.functions.columns import all_not_null
from ambulytics.operators.sequences import pair_first_in_first_out
from ambulytics.operators.skew import HotKeys
from ambulytics.sources.scratch import materialize
from ambulytics.sources.warehouse import read_table

_OUTPUT_COLUMNS = ("pat_enc_csn_id", "cpt_code", "amount")
_IDS_PER_BLOCK = 2**20


def charge_reversal_matching(charges: DataFrame, dated: bool = False) -> DataFrame:
    """Return each ledger line with its ``line_state`` and, if matched, its ``partner_tx_id``.

    Lines are matched on encounter, CPT code, service date and absolute amount. Matching is FIFO in
    posting order: each negative line cancels the earliest preceding positive line not yet reversed.
    If ``dated`` is true, the result also includes ``orig_service_date``.
    """
    amount = F.col("amount")
    match_keys = ["pat_enc_csn_id", "code", "orig_service_date", "size"]
    charge_lines = materialize(
        deduplicate_charges(charges, *_OUTPUT_COLUMNS, "orig_service_date", "post_date")
    )
    matchable_lines = charge_lines.withColumns(
        {
            "code": F.rtrim("cpt_code"),
            "size": F.abs(amount),
            "undated": F.isnull("post_date"),
        }
    ).filter(all_not_null(*match_keys) & (amount != 0))
    block_key = F.struct(
        "undated", "post_date", F.floor(F.col("tx_id") / _IDS_PER_BLOCK)
    )
    with_pair_numbers = pair_first_in_first_out(
        matchable_lines,
        match_keys,
        ["undated", "post_date", "tx_id"],
        amount > 0,
        HotKeys(matchable_lines, match_keys).split_by(block_key),
    )

    min_tx_id = F.min("tx_id")
    max_tx_id = F.max("tx_id")
    days_to_reversal = F.when(
        F.count("post_date") == 2, F.datediff(F.max("post_date"), F.min("post_date"))
    )
    partner_lookup = (
        with_pair_numbers.filter(all_not_null("pair_no"))
        .groupBy(*match_keys, "pair_no")
        .agg(
            min_tx_id.alias("one"),
            max_tx_id.alias("other"),
            days_to_reversal.alias("days_to_reversal"),
        )
        .filter(F.col("one") != F.col("other"))
        .selectExpr(
            "stack(2, one, other, other, one) AS (tx_id, partner_tx_id)",
            "days_to_reversal",
        )
    )
    is_paired = all_not_null("partner_tx_id")
    line_state = (
        F.when(amount < 0, F.when(is_paired, "reversal").otherwise("unmatched"))
        .when(is_paired, "reversed")
        .otherwise("standing")
    )
    output_columns = (
        [*_OUTPUT_COLUMNS, "orig_service_date"] if dated else _OUTPUT_COLUMNS
    )
    return charge_lines.join(partner_lookup, "tx_id", "left").select(
        "tx_id",
        *output_columns,
        line_state.alias("line_state"),
        "partner_tx_id",
        "days_to_reversal"
    )


def run_charge_reversal_matching(spark: SparkSession, warehouse: str) -> DataFrame:
    """Match each reversal to the charge it cancels and report the state of every line."""
    return charge_reversal_matching(read_table(spark, warehouse, "charges"))
