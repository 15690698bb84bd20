"""A merge-on-read table that applies each change exactly once, at a cost proportional to the size of the change."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from shelfwise.operators.shaping import union_by_name
from shelfwise.sources.folders import Folder
from shelfwise.sources.warehouse import Warehouse, conform_to_schema

# Below this segment count, reads are cheap enough to skip compaction.
COMPACTION_THRESHOLD = 8
SEGMENT_PREFIX = "segment-"


class MergeOnReadTable:
    """A warehouse table stored as Parquet segments, whose rows `resolve` merges by key at read time.

    Each change is written as a new segment, then committed by creating an empty marker file whose name
    lists the active segments. Commits are atomic: after a failure, a change is fully applied or not at all.
    Periodic compaction merges the newest segments, including an older one only if it is no larger than
    the newer ones combined, so write amplification is logarithmic. Segments are immutable and never
    deleted, so concurrent readers are unaffected. Only one writer may run at a time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: str | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self._schema = schema
        self._resolve = resolve
        self._partition_by = partition_by
        self._commits = warehouse.location(name) / "_commits"

    def last_change(self) -> str | None:
        """Return the ID of the latest change, or None if nothing has been committed."""
        return self._state()[1]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the merged rows. If `partitions` is given, prune all others without listing or opening their files."""
        return self._merged(self._state()[2], partitions)

    def merge(self, change_id: str, df: DataFrame) -> bool:
        """Commit `df` idempotently. Return True if it was written, or False if `change_id` was already applied."""
        if any(change_id == self._parsed(name)[1] for name in self._commits.names()):
            return False
        self._compact()
        self._commit(change_id, self._state()[2], df)
        return True

    def redo_last(self, df: DataFrame) -> None:
        """Replace the rows added by the latest change with `df`."""
        _, change_id, segment_ids = self._state()
        self._commit(change_id, segment_ids[:-1], df)

    def _compact(self) -> None:
        """Compact segments if needed, excluding the latest change's segment so that `redo_last` can replace it."""
        _, change_id, segment_ids = self._state()
        if len(segment_ids) < COMPACTION_THRESHOLD:
            return
        sizes = [self._segment(segment_id).size() for segment_id in segment_ids[:-1]]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            None,
        )
        if start_index is not None:
            compacted_df = self._merged(segment_ids[start_index:-1]).hint("rebalance")
            self._commit(
                change_id, segment_ids[:start_index], compacted_df, segment_ids[-1:]
            )

    def _commit(
        self,
        change_id: str,
        preceding_ids: list[int],
        df: DataFrame,
        following_ids: Iterable[int] = (),
    ) -> None:
        """Write `df` as a new segment and commit it between the preceding and following segments."""
        names = self.warehouse.location(self.name).names()
        next_id = 1 + max(
            (
                int(name.removeprefix(SEGMENT_PREFIX))
                for name in names
                if name.startswith(SEGMENT_PREFIX)
            ),
            default=0,
        )
        self.warehouse.write(
            f"{self.name}/{SEGMENT_PREFIX}{next_id}",
            conform_to_schema(df, self._schema),
            self._partition_by,
        )
        segment_csv = ",".join(map(str, [*preceding_ids, next_id, *following_ids]))
        (
            self._commits / f"{self._state()[0] + 1:012}_{segment_csv}_{change_id}"
        ).touch()

    def _state(self) -> tuple[int, str | None, list[int]]:
        commit_names = self._commits.names()
        return self._parsed(commit_names[-1]) if commit_names else (0, None, [])

    @staticmethod
    def _parsed(commit_name: str) -> tuple[int, str, list[int]]:
        """Parse a commit file name into its version, latest change ID and segment IDs (oldest first)."""
        version, segment_csv, change_id = commit_name.split("_", 2)
        return (
            int(version),
            change_id,
            [int(segment_id) for segment_id in segment_csv.split(",")],
        )

    def _segment(self, segment_id: int) -> Folder:
        return self.warehouse.location(self.name) / f"{SEGMENT_PREFIX}{segment_id}"

    def _merged(
        self, segment_ids: list[int], partitions: Iterable[object] | None = None
    ) -> DataFrame:
        spark = self.warehouse.spark
        partition_dirs = (
            None
            if partitions is None
            else {f"{self._partition_by}={value}" for value in partitions}
        )
        segment_dfs = [conform_to_schema(spark.range(0).limit(0), self._schema)]
        for segment in map(self._segment, segment_ids):
            folders = (
                [segment]
                if partition_dirs is None
                else [
                    segment / name for name in segment.names() if name in partition_dirs
                ]
            )
            if folders:
                reader = spark.read.schema(self._schema).option(
                    "basePath", segment.path
                )
                segment_dfs.append(reader.parquet(*(folder.path for folder in folders)))
        return self._resolve(union_by_name(segment_dfs))
