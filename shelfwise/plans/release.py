"""Validate the files of a completed report set and promote it to live only if all checks pass."""

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfwise.concurrency import run_concurrently
from shelfwise.functions.numbers import Ratio, sum_or_zero
from shelfwise.operators.grouping import select_dimension
from shelfwise.operators.shaping import union_by_name
from shelfwise.plans.daily import MANIFEST_TOTAL_COLUMNS, STALE_REPORT
from shelfwise.sources.folders import Folder
from shelfwise.sources.warehouse import ReportSet

log = logging.getLogger(__name__)

REQUIRED_REPORTS = (*MANIFEST_TOTAL_COLUMNS, "product_store_cube")
# Relative tolerance when reconciling a store's revenue in the product cube against its total revenue.
CUBE_TOLERANCE = 0.0005
LIVE_MARKER = "_LIVE"


class ReleaseValidationError(RuntimeError):
    """Raised when a report set fails validation. The live release is left unchanged."""


@dataclass(frozen=True)
class Edition:
    """A read-only view of a report set and its stale stock report."""

    reports: ReportSet
    stale: ReportSet

    @classmethod
    def at(cls, folder: Folder) -> "Edition":
        """Open the edition in a build output folder or a release folder."""
        return cls(ReportSet(folder / "reports"), ReportSet(folder / "stale"))

    def __contains__(self, name: str) -> bool:
        return name in self._holder(name)

    def read(self, name: str) -> DataFrame:
        """Read a report by name."""
        return self._holder(name).read(name)

    def checks(self) -> dict[str, bool]:
        """Run the completeness, freshness and reconciliation checks and return their results."""
        is_complete = all(name in self for name in REQUIRED_REPORTS)
        return {
            "complete": is_complete,
            "fresh": self.is_fresh(),
            "adds_up": self._adds_up(),
        }

    def is_fresh(self) -> bool:
        """Return True if both builds finished and the stale stock report's build date is not before the report set's."""
        reports_record = self.reports.record()
        stale_record = self.stale.record()
        return (
            bool(reports_record and stale_record)
            and stale_record.build_day >= reports_record.build_day
        )

    def copy_to(self, folder: Folder, names: Iterable[str] | None = None) -> "Edition":
        """Copy the stale stock report and the reports in `names` (all by default) to `folder`."""
        target = Edition.at(folder)
        run_concurrently(
            *(
                partial(target.stale.copy_from, self.stale, name)
                for name in self.stale.names()
            ),
            *(
                partial(target.reports.copy_from, self.reports, name)
                for name in names or self.reports.names()
            ),
        )
        return target

    def _holder(self, name: str) -> ReportSet:
        return self.stale if name == STALE_REPORT else self.reports

    def _adds_up(self) -> bool:
        if "product_store_cube" not in self or "sales_by_dimension" not in self:
            return False
        cube = self.read("product_store_cube").select(
            "store", col("revenue").alias("in_cube")
        )
        store_totals = select_dimension(
            self.read("sales_by_dimension"), "store"
        ).select("store", "revenue")
        relative_diff = Ratio(
            sum_or_zero("in_cube") - sum_or_zero("revenue"), sum_or_zero("revenue")
        )
        is_reconciled = (relative_diff.part == 0) | (
            abs(relative_diff) < CUBE_TOLERANCE
        ).eqNullSafe(True)
        return (
            union_by_name([cube, store_totals])
            .groupBy("store")
            .agg(is_reconciled.alias("agrees"))
            .filter("NOT agrees")
            .isEmpty()
        )


@dataclass(frozen=True)
class ReleaseStore:
    """Versioned storage that serves reports to readers. Each validated edition is copied to a new numbered release.

    The live release is the latest one with a `_LIVE` marker, which is written only after the copy completes.
    The report set and its stale stock report therefore switch atomically, and an interrupted promotion leaves
    the previous release live. Old releases are retained.
    """

    folder: Folder

    def live(self) -> Edition | None:
        """Return the live edition, or None if none has been promoted yet."""
        release = self._live_release()
        return release and Edition.at(release)

    def live_name(self) -> str | None:
        """Return the name under which the live edition was promoted."""
        release = self._live_release()
        return release and (release / "_NAME").read_text()

    def offer(self, name: str, edition: Edition) -> dict[str, bool]:
        """Promote the edition to live if it passes all checks. Always return the check results."""
        check_results = edition.checks()
        if all(check_results.values()):
            next_version = (
                max(
                    (
                        int(release_name.split("-")[1])
                        for release_name in self._releases()
                    ),
                    default=0,
                )
                + 1
            )
            release = self.folder / f"release-{next_version:08}-{uuid.uuid4().hex[:8]}"
            edition.copy_to(release)
            (release / "_NAME").write_text(name)
            (release / LIVE_MARKER).touch()
        else:
            log.warning("%s was refused: %s", name, check_results)
        return check_results

    def _releases(self) -> list[str]:
        return [name for name in self.folder.names() if name.startswith("release-")]

    def _live_release(self) -> Folder | None:
        releases_desc = (self.folder / name for name in reversed(self._releases()))
        return next(
            (release for release in releases_desc if (release / LIVE_MARKER).exists()),
            None,
        )


def promote_to_live(build_folder: Folder, live_dir: str) -> None:
    """Promote a build's output to `live_dir`, or raise `ReleaseValidationError` listing the failed checks."""
    check_results = ReleaseStore(Folder(build_folder.spark, live_dir)).offer(
        build_folder.path, Edition.at(build_folder)
    )
    if failed_checks := [
        check for check, passed in check_results.items() if not passed
    ]:
        raise ReleaseValidationError(
            f"The live reports stay; failed checks: {', '.join(failed_checks)}"
        )
