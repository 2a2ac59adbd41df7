"""Tests for the research extract and patient archive: stored output and pre-publish validation.

All patient records and the secret are synthetic.
"""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ambulytics.cli import main
from ambulytics.plans import archive, research
from ambulytics.plans.star_schema import ReconciliationError
from ambulytics.sources.releases import Release, Releases
from ambulytics.sources.warehouse import read_table
from tests.compare import assert_rows_equal
from tests.made_up import day, make_visit, write_warehouse
from tests.stops import stop_after_writing


@pytest.fixture
def study(tmp_path):
    """Warehouse with one group of exactly 11 patients per generalization level, and one of 10."""
    patients = [
        *[(f"large{n}", 1930 - n, "2024", "EYES") for n in range(11)],
        *[(f"any age{n}", 1950 + 5 * n, "2024", "SKIN") for n in range(11)],
        *[
            (f"any place{n}", None if n else 1980, "2024", f"CLINIC {n}")
            for n in range(11)
        ],
        *[(f"few{n % 10}", 1980, "2023", "EYES") for n in range(12)],
    ]
    return write_warehouse(
        tmp_path / "warehouse",
        patient=[
            {"mrn": mrn, "birth_date": birth_year and day(f"{birth_year}-12-31")}
            for mrn, birth_year, *_ in patients
        ],
        appointment=[
            make_visit(
                f"{year}-03-01", csn=str(n), mrn=mrn, dept_specialty_name=specialty
            )
            for n, (mrn, _, year, specialty) in enumerate(patients)
        ],
    )


def test_extract_generalizes_small_groups_and_stores_key_mapping_separately(
    spark, study, tmp_path
):
    (tmp_path / "secret").write_text("made-up secret\n")
    output = str(tmp_path / "output")
    options = [
        "--warehouse",
        study,
        "--output",
        output,
        "--secret",
        str(tmp_path / "secret"),
    ]
    main(["research_visit_extract", *options])
    shared, private = (
        Releases.open(spark, output, name).current()
        for name in ("research", "research_keys")
    )
    assert_rows_equal(
        shared.read("visits").groupBy(*research.QUASI_IDENTIFIERS).count(),
        [(2024, "EYES", 90, 11), (2024, "SKIN", None, 11), (2024, None, None, 11)],
    )
    assert_rows_equal(private.read("suppression"), [(45, 11 + 1 + 12, 11 + 12, 12)])
    mapping = (
        private.read("mapping")
        .join(shared.read("visits"), ["visit_key", "patient_key"])
        .collect()
    )
    assert len(mapping) == 33 and list(shared.parts) == ["visits"]
    assert all(
        row.visit_key == sha256(f"made-up secret{row.csn}".encode()).hexdigest()
        for row in mapping
    )
    table_contents = [
        str(release.read(table).collect())
        for release in (shared, private)
        for table in release.parts
    ]
    assert "made-up" not in f"{table_contents} {shared.schemas} {private.schemas}"


def test_extract_with_undersized_group_is_not_published(
    spark, study, tmp_path, monkeypatch
):
    original_coarsened_groups = research.coarsened_groups
    monkeypatch.setattr(
        research,
        "coarsened_groups",
        lambda visits: original_coarsened_groups(visits, min_patients=10),
    )
    with pytest.raises(research.DisclosureError, match="1 groups"):
        research.run_research_visit_extract(spark, study, str(tmp_path))
    assert not list(tmp_path.glob("research*/published"))


@pytest.fixture
def history(tmp_path):
    """Warehouse where only patient ``gone`` (and its merged record) has been inactive since 2020."""
    return write_warehouse(
        tmp_path / "warehouse",
        patient=[
            *[
                {"mrn": mrn, "pat_id": mrn.upper()}
                for mrn in ("gone", "billed", "back", "never seen")
            ],
            {"mrn": "gone too", "merged_into_mrn": "gone"},
            {"mrn": "old record", "merged_into_mrn": "back"},
        ],
        appointment=[
            *[
                make_visit("2020-12-31", mrn=mrn)
                for mrn in ("gone", "gone", "billed", "old record", "unknown")
            ],
            make_visit("2021-01-01", mrn="back"),
        ],
        charges=[
            {"tx_id": 1, "pat_id": "BILLED", "post_date": day("2021-02-01")},
            {"tx_id": 2, "pat_id": "GONE"},
        ],
        nurse_only=[{"mrn": "gone too"}],
    )


def test_interrupted_archive_is_not_published_and_rerun_moves_all_patient_records(
    spark, history, tmp_path
):
    releases = Releases.open(spark, str(tmp_path), "archive")
    with stop_after_writing("archived_patient"):
        archive.run_inactive_patient_archive(spark, history, str(tmp_path))
    assert releases.last_number() == 0
    expected_counts = {
        "patient": (4, 2),
        "appointment": (4, 2),
        "charges": (1, 1),
        "nurse_only": (0, 1),
    }
    assert_rows_equal(
        archive.run_inactive_patient_archive(spark, history, str(tmp_path)),
        [
            (name, None, None, expected_counts.get(name, [0])[0])
            for name in archive.OWNER_SPECS
        ]
        + [
            (name, "gone", day("2020-12-31"), count)
            for name, (_, count) in expected_counts.items()
        ],
    )
    for name in expected_counts:
        combined_df = releases.latest(f"live_{name}").union(
            releases.latest(f"archived_{name}")
        )
        assert_rows_equal(combined_df, read_table(spark, history, name).collect())


def test_archive_with_altered_values_is_not_published(
    spark, history, tmp_path, monkeypatch
):
    original_write = Release.write
    monkeypatch.setattr(
        Release,
        "write",
        lambda release, name, df: original_write(release, name, df.fillna(0)),
    )
    with pytest.raises(ReconciliationError, match="rows of charges$"):
        archive.run_inactive_patient_archive(spark, history, str(tmp_path))
    assert Releases.open(spark, str(tmp_path), "archive").last_number() == 0


def test_validate_split_rejects_patient_in_both_live_and_archived(spark, history):
    control_totals = archive.compute_control_totals(
        {"patient": read_table(spark, history, "patient")}
    )
    part = F.when(F.col("id") == "gone", "archived").otherwise("live")
    with pytest.raises(ReconciliationError, match="both parts"):
        archive.validate_split(
            control_totals,
            control_totals.withColumns({"surviving_mrn": F.lit("gone"), "part": part}),
        )
