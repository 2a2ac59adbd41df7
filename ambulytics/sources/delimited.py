"""Parse and validate lines of delimited text into typed rows.

Spark's CSV reader is not used: it skips blank lines, does not enforce required fields or maximum
lengths, and cannot report why a line is malformed.
"""

import codecs
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The only accepted date and timestamp formats. A cast alone would be too lenient.
_TYPE_PATTERNS = {
    DateType(): rf"\A{_DATE_PATTERN}\z",
    TimestampNTZType(): rf"\A{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,7}})?\z",
}


@dataclass(frozen=True)
class FileLayout:
    """Schema and constraints of a delimited file.

    Fields appear in schema order and are not quoted or trimmed. An empty field is parsed as null.
    """

    schema: StructType
    required: Sequence[str]
    max_lengths: Mapping[str, int]
    separator: str = "|"


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse ``line_text`` into the layout's columns, adding ``field_count`` and the first error.

    ``reason`` is null for a valid line. Otherwise it is the first failed check among
    ``bad_encoding`` (invalid UTF-8), ``field_count``, ``missing_key``, ``too_long`` and
    ``bad_datetime``, and ``column_name`` is the leftmost column with that error. A single trailing
    carriage return is ignored.
    """
    line = F.col("line_text")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    field_exprs = [
        f"{_cast_field_sql(i, field)} AS `{field.name}`"
        for i, field in enumerate(layout.schema)
    ]
    # Emit the error columns through a generator to block predicate pushdown. Otherwise a filter
    # on them would re-evaluate the split for every field it checks.
    error_expr = "inline(array(struct(_fault[0] AS reason, _fault[1] AS column_name)))"
    return (
        lines.withColumn("_f", F.split(stripped_line, re.escape(layout.separator)))
        .selectExpr(
            "*",
            "size(_f) AS field_count",
            f"{_first_error_sql(layout)} AS _fault",
            *field_exprs,
        )
        .selectExpr("*", error_expr)
        .drop("_f", "_fault")
    )


def decoded(raw_text: Column, encoding: str) -> Column:
    """Decode raw text read from a file in UTF-8 or a single-byte code page such as cp1252."""
    if codecs.lookup(encoding).name == "utf-8":
        return raw_text
    latin_1 = bytes(range(256)).decode("latin-1")
    code_page = "".join(
        codecs.iterdecode((bytes([byte]) for byte in range(256)), encoding, "replace")
    )
    if len(code_page) != len(latin_1) or not code_page.startswith(latin_1[:128]):
        raise ValueError(f"{encoding} is not a single-byte extension of ASCII")
    return F.translate(
        F.decode(raw_text.cast("binary"), "ISO-8859-1"), latin_1[128:], code_page[128:]
    )


def _cast_field_sql(index: int, field: StructField) -> str:
    """Build SQL that casts ``_f[index]`` to the field's type; null if missing, empty or invalid."""
    return f"if(get(_f, {index}) != '', try_cast(_f[{index}] AS {field.dataType.simpleString()}), NULL)"


def _first_error_sql(layout: FileLayout) -> str:
    """Build SQL for the reason and column of the first validation error in ``_f``; null if valid."""
    branches = [
        f"WHEN {condition} THEN array('{reason}', {column})"
        for reason, condition, column in _iter_validation_checks(layout)
    ]
    return f"CASE {' '.join(branches)} END"


def _iter_validation_checks(layout: FileLayout) -> Iterator[tuple[str, str, str]]:
    """Yield (reason, failure condition SQL, column name SQL) per check, in order of precedence."""
    field_names = layout.schema.names
    yield "bad_encoding", "NOT is_valid_utf8(line_text)", "NULL"
    yield "field_count", f"size(_f) != {len(field_names)}", "NULL"

    for name in layout.required:
        yield "missing_key", f"_f[{field_names.index(name)}] = ''", f"'{name}'"

    # Byte length is cheap, so characters are counted only if a field's bytes exceed its limit.
    # Keep the lambda: it makes Spark compile the projection as many small methods instead of one
    # that is too large for the JVM to optimize, and several times slower.
    limits = [str(layout.max_lengths.get(name, "NULL")) for name in field_names]
    exceeds_bytes = " OR ".join(
        f"octet_length(_f[{i}]) > {limit}" for i, limit in enumerate(limits)
    )
    too_long_flags = (
        f"zip_with(_f, array({', '.join(limits)}), (text, most) -> length(text) > most)"
    )
    error_position = f"int(array_position({too_long_flags}, true))"
    quoted_names = ", ".join(f"'{name}'" for name in field_names)
    yield "too_long", f"({exceeds_bytes}) AND {error_position} > 0", f"elt({error_position}, {quoted_names})"

    for i, field in enumerate(layout.schema):
        if pattern := _TYPE_PATTERNS.get(field.dataType):
            is_valid = f"_f[{i}] RLIKE r'{pattern}' AND {_cast_field_sql(i, field)} IS NOT NULL"
            yield "bad_datetime", f"_f[{i}] != '' AND NOT ({is_valid})", f"'{field.name}'"
