"""Match, clean and parse manually entered or spreadsheet-exported text.

Comparisons with literals ignore case and trailing spaces. Join and grouping keys are never passed
through these functions, so they are compared exactly.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike, as_column

NULL_LITERAL = "NULL"
FLOAT_ARTIFACT = ".0"


def normalize_text(text: ColumnLike) -> Column:
    """Lowercase the text and trim trailing spaces."""
    return F.lower(F.rtrim(text))


def text_equals(text: ColumnLike, value: str) -> Column:
    """Check whether the text equals ``value``, ignoring case and trailing spaces."""
    return normalize_text(text) == value.lower()


def text_in(text: ColumnLike, values: Iterable[str]) -> Column:
    """Check whether the text is in ``values``, ignoring case and trailing spaces."""
    return normalize_text(text).isin([value.lower() for value in values])


def text_length(text: ColumnLike) -> Column:
    """Return the length of the text, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def is_missing(text: ColumnLike, placeholders: Iterable[str]) -> Column:
    """Check whether the text is null or a placeholder. Never null, so it is safe to negate."""
    return F.isnull(text) | text_in(text, placeholders)


def classify_codes(code: ColumnLike, code_sets: Mapping[str, Iterable[str]]) -> Column:
    """Return the label of the first code set containing the code, or null if none does."""
    return F.coalesce(
        *[F.when(text_in(code, codes), label) for label, codes in code_sets.items()]
    )


def parse_null_literal(text: ColumnLike) -> Column:
    """Convert the string ``NULL`` to null, ignoring case and trailing spaces."""
    trimmed = F.rtrim(text)
    is_value = (F.octet_length(trimmed) != len(NULL_LITERAL)) | (
        F.upper(trimmed) != NULL_LITERAL
    )
    return F.when(is_value, as_column(text))


def strip_float_artifact(
    text: ColumnLike, passes: Column | int = 1, suffix_only: bool = False
) -> Column:
    """Remove ``.0`` from an ID that was formatted as a float, so ``120.0`` becomes ``120``.

    Unless ``suffix_only`` is set, every occurrence is removed, so ``10.05`` becomes ``105``. One
    removal can create a new match (``1..00``); ``passes`` sets the number of passes per row.
    """

    def strip(value: ColumnLike) -> Column:
        if suffix_only:
            return F.regexp_replace(value, rf"{re.escape(FLOAT_ARTIFACT)}\z", "")
        return F.replace(value, F.lit(FLOAT_ARTIFACT))

    single_pass = strip(text)
    multi_pass = F.aggregate(
        F.array_repeat(F.lit(0), passes), as_column(text), lambda acc, _: strip(acc)
    )
    return F.when(single_pass.contains(FLOAT_ARTIFACT), multi_pass).otherwise(
        single_pass
    )


def whole_number(text: ColumnLike) -> Column:
    """Parse an optionally signed integer of 1-9 digits. Blank text is 0; invalid text is null."""
    trimmed = F.trim(text)
    return F.when(trimmed == "", 0).when(
        trimmed.rlike(r"\A[+-]?[0-9]{1,9}\z"), trimmed.try_cast("int")
    )
