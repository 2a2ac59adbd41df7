"""Detect consecutively repeated passages, such as spam or looping model output.

A *run* is a maximal periodic word sequence: adding an adjacent word would break its smallest ``period``.
Texts in a batch share one suffix array but use disjoint symbols, so each is searched independently and
no shuffle is needed. A text of n words takes O(n log n) time and memory, however repetitive it is.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike
from ambulytics.llm.arrays import Words, list_array, ragged_indices, to_utf8_buffers
from ambulytics.llm.documents import (
    to_keyed_rows,
    restore_rows_with_text,
    text_or_empty,
    split_words,
)
from ambulytics.llm.suffix_arrays import find_maximal_runs
from ambulytics.llm.workers import apply_chunked_udf

MIN_LENGTH = 6
MIN_PERIODS = 4

_RUNS_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def find_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Add each text's periodic ``runs`` and its ``collapsed`` text.

    A run must span at least ``min_length`` words and ``min_periods`` periods. It has a ``start``
    (zero-based word offset), a ``length`` and a ``period``. Runs are sorted by start, then period, and
    may overlap or nest. Collapsing removes every word after the first period of any run, along with its
    trailing whitespace; all other formatting is preserved. Words are compared exactly.

    Null or empty texts have no runs and are unchanged, and long texts are searched in full. All rows and
    their other columns are preserved, including duplicates and null ids. Empty input gives empty output.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")
    find_in_batch = partial(
        _find_runs_in_batch, min_length=min_length, min_periods=min_periods
    )
    result = apply_chunked_udf(
        docs.sparkSession, find_in_batch, _RUNS_RESULT_SCHEMA, text=text_or_empty()
    )
    collapsed = F.when(F.isnotnull("text"), result["collapsed"])
    return docs.withColumns({"runs": result["runs"], "collapsed": collapsed})


def collapse_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Replace each document's text with the ``collapsed`` text from ``find_runs``."""
    rows = to_keyed_rows(docs).select("row", "row.text")
    return restore_rows_with_text(
        find_runs(rows, min_length, min_periods), F.col("collapsed")
    )


def longest_run(runs: ColumnLike = "runs") -> Column:
    """Return a text's longest run, or null if it has none. Ties go to the first run."""

    def pick_longer(longest: Column, run: Column) -> Column:
        return F.when(run["length"] > longest["length"], run).otherwise(longest)

    return F.aggregate(runs, F.get(runs, 0), pick_longer)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Return the longest run, and digests of the runs and retained words, per ``find_runs`` row."""
    formatted_runs = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.withColumn("longest", longest_run()).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", formatted_runs), 256).alias("runs_sha256"),
        F.sha2(F.concat_ws(" ", split_words("collapsed")), 256).alias(
            "collapsed_sha256"
        ),
    )


def _find_runs_in_batch(
    piece: pa.RecordBatch, min_length: int, min_periods: int
) -> pa.StructArray:
    words = Words.of(piece["text"])
    text_idx, word_pos = ragged_indices(words.counts)
    start, length, period = find_maximal_runs(
        np.append(text_idx << 32 | words.numbers(), -1)
    )
    is_long_enough = length >= np.maximum(min_length, min_periods * period)
    start, length, period = (
        start[is_long_enough],
        length[is_long_enough],
        period[is_long_enough],
    )

    cut_starts, cut_ends = (
        np.bincount(start + offset, minlength=len(text_idx) + 1)
        for offset in (period, length)
    )
    collapsed = words.cut_out(
        np.cumsum(cut_starts - cut_ends)[:-1] > 0, to_utf8_buffers(piece["text"])[0]
    )
    runs = pa.StructArray.from_arrays(
        [word_pos[start], length, period], ["start", "length", "period"]
    )
    runs_by_text = list_array(np.searchsorted(start, words.offsets), runs)
    return pa.StructArray.from_arrays([runs_by_text, collapsed], ["runs", "collapsed"])
