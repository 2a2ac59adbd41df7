"""Tests for parsing, line numbering, releases and scratch storage. Malformed lines are synthetic."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, suppress
from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ambulytics.ingest.feed import APPOINTMENT_FILE_LAYOUT
from ambulytics.session import default_setting
from ambulytics.sources.delimited import parse_lines
from ambulytics.sources.drop_folder import list_deliveries, read_deliveries
from ambulytics.sources.releases import (
    NotPublishedError,
    ReleaseConflictError,
    Releases,
    collect_partition_names,
)
from ambulytics.sources.scratch import materialize, materialized, scratch_scope
from tests.compare import assert_rows_equal
from tests.made_up import HEADER, day, line, parse_datetime


def parse_appointment_lines(spark, texts):
    lines_df = spark.createDataFrame([(text,) for text in texts], "line_text string")
    return parse_lines(lines_df, APPOINTMENT_FILE_LAYOUT)


def test_reports_first_validation_error_per_line(spark):
    expected_errors = {
        "": ("field_count", None),
        line("1") + "|": ("field_count", None),
        HEADER: ("bad_datetime", "appt_time"),
        line("", age="x" * 201): ("missing_key", "csn"),
        line("1", pulse="x" * 201, age="x" * 201, appt_time="?"): ("too_long", "age"),
        line("1", cancel_reason_cmt="x" * 501): ("too_long", "cancel_reason_cmt"),
        line("1", cancel_reason_cmt="x" * 500, age="🙂" * 200): (None, None),
        line("NULL") + "\r": (None, None),
        line("1") + "\r\r": ("bad_datetime", "enc_close_date"),
    }
    for text in (
        "NULL",
        "2023-02-29",
        "0000-01-01",
        "2024-1-05",
        "2024-01-05 ",
        "2024-01-05T",
    ):
        expected_errors[line("1", appt_made_date=text)] = (
            "bad_datetime",
            "appt_made_date",
        )
    invalid_fractions = (" 10:00:00.", " 10:00:00.12345678")
    for text in (
        "",
        " 24:00:00",
        " 23:59:60",
        " 10:00",
        "T10:00:00",
        *invalid_fractions,
    ):
        expected_errors[line("1", appt_time=f"2024-01-05{text}")] = (
            "bad_datetime",
            "appt_time",
        )
    assert_rows_equal(
        parse_appointment_lines(spark, expected_errors).select(
            "line_text", "reason", "column_name"
        ),
        [(text, *error) for text, error in expected_errors.items()],
    )


def test_timestamp_parsing_matches_python_on_fuzzed_input(spark):
    rng, expected = random.Random(8), {}
    for _ in range(3000):
        chars = list(rng.choice(["2024-02-29 23:59:59", "1900-02-28 00:00:00.1234567"]))
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*"0012346899 -:.TZ+٣\t", "", "10"]
            )
        text = "".join(chars)
        matches_format = re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,7})?", text, re.ASCII
        )
        expected[text] = (None, "bad_datetime")
        with suppress(ValueError):
            if matches_format and text[11:13] != "24":
                expected[text] = (parse_datetime(text), None)
    parsed_df = parse_appointment_lines(
        spark, [line(text, appt_time=text) for text in expected]
    )
    actual_df = parsed_df.selectExpr(
        "csn", "if(reason IS NULL, appt_time, NULL) AS read", "reason"
    )
    rows = actual_df.toArrow().to_pylist()
    assert {row["csn"]: (row["read"], row["reason"]) for row in rows} == expected


def test_fields_are_parsed_verbatim(spark):
    text = line(" 1 ", mrn='"a\\', appt_time="2024-03-10 02:30:00.9999999")
    assert_rows_equal(
        parse_appointment_lines(spark, [text]).select("csn", "mrn", "age", "appt_time"),
        [(" 1 ", '"a\\', None, parse_datetime("2024-03-10 02:30:00.999999"))],
    )


def test_preserves_line_numbers_across_input_splits_and_part_files(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    texts = ["", "carriage\rreturn\r", *[f"lïne {n}" for n in range(200)], ""]
    delivery_dir = tmp_path / "2020-01-01" / "2025-02-11"
    (delivery_dir / "in parts").mkdir(parents=True)
    lines_by_file = {
        "a+b 100% [1].txt": texts,
        "in parts/part-0": texts[:90],
        "in parts/part-1": texts[90:],
        ".still arriving": texts,
    }
    for name, lines in lines_by_file.items():
        (delivery_dir / name).write_bytes(
            "".join(f"{text}\n" for text in lines).encode()
        )
    drop_folder = str(delivery_dir.parent)
    assert_rows_equal(
        read_deliveries(spark, drop_folder, list_deliveries(spark, drop_folder)),
        [
            (name, day("2025-02-11"), line_number, text)
            for name in ("a+b 100% [1].txt", "in parts")
            for line_number, text in enumerate(texts, 1)
        ],
    )


def test_unpublished_release_is_not_visible_to_readers(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(NotPublishedError):
        releases.latest("numbers")
    with releases.draft() as release:
        release.write("numbers", spark.range(1))
    with pytest.raises(InterruptedError), releases.draft() as release:
        release.write("numbers", spark.range(20))
        raise InterruptedError
    assert releases.latest("numbers").count() == 1
    with releases.draft() as release:
        release.append("numbers", spark.range(300))
    assert releases.latest("numbers").count() == 301


def test_only_one_concurrent_writer_publishes(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    barrier = Barrier(6)

    def publish(writer_id):
        with suppress(ReleaseConflictError):
            with releases.draft() as release:
                release.notes["writer"] = writer_id
                barrier.wait(timeout=60)
            return writer_id

    for release_number in range(1, 8):
        with ThreadPoolExecutor(6) as pool:
            successful_writers = list(filter(None, pool.map(publish, "abcdef")))
        assert successful_writers == [releases.current().notes["writer"]]
        assert releases.last_number() == release_number


def test_release_overwrites_only_specified_partitions(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    partition_by = F.nullif(F.col("id") % 3, F.lit(0))
    with releases.draft() as first:
        first.write("numbers", spark.range(6), partition_by)
    with releases.draft() as second:
        second.write(
            "numbers",
            spark.range(9, 10),
            partition_by,
            collect_partition_names(spark.range(2), partition_by),
        )
    assert_rows_equal(releases.latest("numbers"), [(2,), (5,), (9,)])
    assert second.folders("numbers", ["2"]) == first.folders("numbers", ["2"])
    assert first.read("numbers").count() == 6


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: str(tmp_path))
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = get_first_input_file(materialize(spark.range(3)))
        assert scratch_file.exists()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or str(tmp_path)
    assert scratch_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_materialized_decorator_cleans_up_intermediate_files(spark):
    intermediate_files = []

    @materialized
    def deduplicate(df):
        materialized_df = materialize(df)
        intermediate_files.append(get_first_input_file(materialized_df))
        return materialized_df.distinct()

    original_conf = spark.conf.getAll
    assert deduplicate(spark.range(3)).count() == 3
    assert not intermediate_files[0].exists() and spark.conf.getAll == original_conf


def test_default_setting_persists_until_last_context_exits(spark):
    key = "spark.ambulytics.madeUpForTheTest"
    with ExitStack() as stack:
        with default_setting(spark, key, "on"):
            stack.enter_context(default_setting(spark, key, "on"))
        assert spark.conf.get(key, None) == "on"
    assert spark.conf.get(key, None) is None
