"""Parquet tables with partial updates and crash-safe, multi-table transactions.

Spark cannot overwrite a table that it is reading, and an interrupted overwrite loses data.
Changes are therefore written to new folders, and a small JSON commit file then records which
folders hold each bucket. Until that file exists, readers and restarted jobs see the old snapshot.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from corpuslens.sources.files import Files, escape_glob
from corpuslens.sources.tables import empty_table
from corpuslens.workspace import Measured, measure

_SINGLE_BUCKET_EXPR = "0"

# Compact a bucket's appended folders once this many of them are of similar size.
_RUNS_PER_MERGE = 4


@dataclass(frozen=True)
class Table:
    """Definition of a table in the store.

    Attributes:
        bucket_by: An integer SQL expression that assigns rows to buckets. A bucket is the unit
            of rewriting, not of parallelism, and empty buckets use no storage.
        summed: A column of signed deltas. On read, rows that match on all other columns are
            summed, and dropped if the sum is 0.
    """

    name: str
    schema: str
    bucket_by: str = _SINGLE_BUCKET_EXPR
    summed: str | None = None


@dataclass(frozen=True)
class _Commit:
    """A commit file. Each table's ``folders`` are ``<write>/bucket=<number>``, oldest first."""

    version: int = 0
    batch_id: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)

    @property
    def in_use(self) -> set[str]:
        return {
            folder
            for table_folders in self.folders.values()
            for folder in table_folders
        }


class Store:
    """A transactional table store in one folder, opened at its latest commit.

    Supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._files = Files(spark)
        self._own_folders: set[str] = set()
        self._state = _Commit()
        if commits := [
            name for name in self._files.names(f"{path}/commits") if name[0].isdigit()
        ]:
            self._state = _Commit(
                **self._files.read_json(f"{path}/commits/{commits[-1]}")
            )

    @property
    def batch_id(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._state.batch_id

    def __contains__(self, table: Table) -> bool:
        return table.name in self._state.folders

    def locate(self, table: Table, df: DataFrame, **metrics: Column) -> Measured:
        """Compute metrics on ``df``, plus a ``buckets`` metric listing its target buckets."""
        return measure(df, buckets=collect_set(expr(table.bucket_by)), **metrics)

    def read(self, table: Table, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the table, or only the given buckets. A table that was never written is empty."""
        folders = _filter_bucket_folders(self._folders(table), buckets)
        df = self._scan(table, folders)
        return (
            _sum_deltas(table, df)
            if len(set(map(_parse_bucket_id, folders))) < len(folders)
            else df
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without overwriting existing ones. Must be called within a transaction.

        A bucket's newest folders are compacted when there are several and none is much larger
        than all later ones combined. This keeps write amplification logarithmic in table size.
        """
        new_folders = self._put(table, _rebalance_by_bucket(table, df))
        folders = self._folders(table) + new_folders
        candidates = (
            self._mergeable(_filter_bucket_folders(folders, [_parse_bucket_id(new)]))
            for new in new_folders
        )
        if to_compact := [
            folder
            for group in candidates
            if len(group) >= _RUNS_PER_MERGE
            for folder in group
        ]:
            compacted = self._put(
                table,
                _rebalance_by_bucket(
                    table, _sum_deltas(table, self._scan(table, to_compact))
                ),
            )
            folders = [
                folder for folder in folders if folder not in to_compact
            ] + compacted
        self._record(table, folders)

    def write(
        self,
        table: Table,
        df: DataFrame,
        buckets: Collection[int] | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite the table, or only the given buckets. Must be called within a transaction.

        Args:
            df: The new rows. They are rebalanced by bucket first, so that each task does not
                write a file into every bucket; a large bucket is still split across tasks.
            kept: Existing rows to retain, from ``read``. They are already grouped by bucket and
                are not shuffled.
        """
        bucketed_df = _rebalance_by_bucket(table, df)
        if kept is not None:
            bucketed_df = _with_bucket(table, kept).union(bucketed_df)
        new_folders = self._put(table, bucketed_df)
        if _filter_bucket_folders(new_folders, buckets) != new_folders:
            raise ValueError(
                f"Some rows for {table.name} lie outside the buckets being replaced"
            )
        replaced = set(_filter_bucket_folders(self._folders(table), buckets))
        self._record(
            table,
            [old for old in self._folders(table) if old not in replaced] + new_folders,
        )

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[None]:
        """Commit all writes in the block atomically. Reads inside the block see those writes.

        Folders written by this instance are deleted once neither of the last two commits
        references them.
        """
        previous = self._state
        try:
            yield
            batch_id = previous.batch_id if batch_id is None else batch_id
            self._state = replace(
                self._state, version=previous.version + 1, batch_id=batch_id
            )
            commit_path = f"{self.path}/commits/{self._state.version:012}.json"
            self._files.write_json(commit_path, asdict(self._state))
        except BaseException:
            self._state = previous
            raise
        for folder in self._own_folders - previous.in_use - self._state.in_use:
            self._files.remove_folder(f"{self.path}/{folder}")
            self._own_folders.remove(folder)

    def superseded_folders(self) -> list[str]:
        """List folders from earlier or interrupted runs that the latest commit does not reference.

        They are safe to delete while no job is reading or writing the store.
        """
        all_folders = set()
        for table_name in self._state.folders:
            for write_id in self._files.names(f"{self.path}/{table_name}"):
                all_folders |= self._bucket_folders(f"{table_name}/{write_id}")
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_folders - self._state.in_use)
        ]

    def _folders(self, table: Table) -> list[str]:
        return self._state.folders.get(table.name, [])

    def _record(self, table: Table, folders: list[str]) -> None:
        self._state = replace(
            self._state, folders={**self._state.folders, table.name: folders}
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table.schema)
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _put(self, table: Table, bucketed_df: DataFrame) -> list[str]:
        write_dir = f"{table.name}/{uuid.uuid4().hex}"
        bucketed_df.write.partitionBy("bucket").parquet(f"{self.path}/{write_dir}")
        new_folders = self._bucket_folders(write_dir)
        self._own_folders |= new_folders
        return sorted(new_folders)

    def _mergeable(self, folders: list[str]) -> list[str]:
        """Return compaction candidates, newest first.

        Stops before the first folder that is over twice the combined size of all newer ones.
        """
        candidates, total_bytes = [], 0
        for folder in reversed(folders):
            folder_bytes = self._files.size(f"{self.path}/{folder}")
            if candidates and folder_bytes > 2 * total_bytes:
                break
            candidates = [*candidates, folder]
            total_bytes = total_bytes + folder_bytes
        return candidates

    def _bucket_folders(self, write_dir: str) -> set[str]:
        names = self._files.names(f"{self.path}/{write_dir}")
        return {f"{write_dir}/{name}" for name in names if name.startswith("bucket=")}


def _with_bucket(table: Table, df: DataFrame) -> DataFrame:
    return df.to(StructType.fromDDL(table.schema)).withColumn(
        "bucket", expr(table.bucket_by)
    )


def _rebalance_by_bucket(table: Table, df: DataFrame) -> DataFrame:
    partition_cols = [] if table.bucket_by == _SINGLE_BUCKET_EXPR else ["bucket"]
    return _with_bucket(table, df).hint("rebalance", *partition_cols)


def _sum_deltas(table: Table, df: DataFrame) -> DataFrame:
    if not table.summed:
        return df
    grouped = df.groupBy(*df.drop(table.summed).columns)
    return grouped.agg(F.sum(table.summed).alias(table.summed)).filter(
        col(table.summed) != 0
    )


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _filter_bucket_folders(
    folders: list[str], buckets: Collection[int] | None
) -> list[str]:
    """Return the folders for the given buckets, or all folders if ``buckets`` is None."""
    bucket_ids = set(buckets or ())
    return [
        folder
        for folder in folders
        if buckets is None or _parse_bucket_id(folder) in bucket_ids
    ]
