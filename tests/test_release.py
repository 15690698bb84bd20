"""Tests for validating a report set and promoting it to live. The invalid report sets are synthetic."""

import gzip
import json
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pytest

from shelfwise.plans import release
from shelfwise.plans.release import (
    Edition,
    ReleaseStore,
    ReleaseValidationError,
    promote_to_live,
)
from shelfwise.sources.folders import Folder
from shelfwise.sources.warehouse import ReportSet
from tests.results import values

NOON = datetime(2026, 3, 10, 12, tzinfo=UTC)


@pytest.fixture(autouse=True)
def few_required_reports():
    with mock.patch.object(
        release, "REQUIRED_REPORTS", ("product_store_cube", "stale_stock_report")
    ):
        yield


def built(spark, cube="('North', 10000)", stale_at=NOON, with_stale_list=True):
    folder = Folder.scratch(spark, "edition")
    edition = Edition.at(folder)
    sales_df = spark.sql(
        "VALUES ('store', 'North', 10000), ('store', 'South', 0), ('month', '3', 10000)"
    )
    edition.reports.publish(
        "sales_by_dimension", sales_df.toDF("dimension", "member", "revenue")
    )
    edition.reports.publish(
        "product_store_cube", spark.sql(f"VALUES {cube}").toDF("store", "revenue")
    )
    if with_stale_list:
        edition.stale.publish("stale_stock_report", spark.range(0))
    edition.reports.stamp(NOON)
    edition.stale.stamp(stale_at)
    return folder


@pytest.mark.parametrize(
    "damage, failed",
    [
        (
            {
                "cube": "('North', 9000), ('North', 1004)",
                "stale_at": NOON.replace(hour=0),
            },
            [],
        ),
        ({"cube": "('North', 10005)"}, ["adds_up"]),
        (
            {"cube": "('North', 10000), ('South', 1)", "stale_at": None},
            ["fresh", "adds_up"],
        ),
        (
            {"stale_at": NOON.replace(day=9, hour=23), "with_stale_list": False},
            ["complete", "fresh"],
        ),
    ],
)
def test_only_expected_validation_checks_fail(spark, damage, failed):
    checks = Edition.at(built(spark, **damage)).checks()
    assert [check for check, passed in checks.items() if not passed] == failed


def test_rejected_or_interrupted_promotion_leaves_live_release_unchanged(
    spark, output_dir
):
    release_store = ReleaseStore(Folder(spark, output_dir))
    new_build = built(spark, cube="('North', 10001)")
    assert release_store.live() is None
    promote_to_live(built(spark), output_dir)
    with pytest.raises(ReleaseValidationError, match="adds_up"):
        promote_to_live(built(spark, cube="('North', 1)"), output_dir)
    with mock.patch.object(
        ReportSet, "copy_from", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        promote_to_live(new_build, output_dir)
    with mock.patch.object(
        Folder, "touch", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        promote_to_live(new_build, output_dir)
    assert values(release_store.live().read("product_store_cube"), "revenue") == [10000]

    promote_to_live(new_build, output_dir)
    assert values(release_store.live().read("product_store_cube"), "revenue") == [10001]
    assert all(release_store.live().checks().values())


def test_release_compresses_only_large_reports(spark, output_dir):
    promote_to_live(built(spark), output_dir)
    (reports_dir,) = Path(output_dir).glob("release-*/reports")
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in reports_dir.glob("product_store_cube/part-*")
    )
    assert [json.loads(line) for line in content.splitlines()] == [
        {"store": "North", "revenue": 10000}
    ]
    assert {file.suffix for file in reports_dir.glob("sales_by_dimension/part-*")} == {
        ".json"
    }
