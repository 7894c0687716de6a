"""Versioned Parquet tables with atomic commits.

An in-place Parquet overwrite cannot read the data it replaces, cannot empty a partition, and leaves
a partial table if interrupted. Instead, every change is written to a new folder and committed
through a small manifest that lists the table's folders. Readers always see a consistent snapshot,
unaffected rows are not rewritten, and no files are ever deleted.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import (
    days_of_month,
    is_on_days,
    year_month,
    year_month_of,
)
from tallyhouse.sources.files import Folder, Record

MONTH_COLUMN = "year_month"
# Default partition: all rows of an unpartitioned table, and null-date rows of a partitioned one.
NO_MONTH = 0
# Once appends fragment a month into this many folders, the next write compacts it.
MAX_FOLDERS_PER_MONTH = 16
_CORES_FOR_DAILY_FILES = 96


class MissingTableError(LookupError):
    """Raised when the table was never written or has been dropped."""


class _Version(NamedTuple):
    number: int
    schema: StructType | None
    """None if the table does not exist."""
    folders: dict[int, dict[str, list[str]]]
    """Folders per month, oldest first, each mapped to the days replaced since it was written."""
    notes: dict
    fresh_notes: dict

    @classmethod
    def parse(cls, number: int, content: Mapping) -> "_Version":
        if not content:
            return cls(number, None, {}, {}, {})
        schema = StructType.fromJson(content["schema"])
        folders = {int(month): names for month, names in content["folders"].items()}
        return cls(number, schema, folders, content["notes"], content["fresh_notes"])


class Table:
    """A stored table, optionally partitioned by the month of `month_of` and sorted by `order_by`.

    Individual days can be replaced in a partitioned table, or in a small unpartitioned one with a
    `dated_by` column. If the table has a `key`, appends are upserts on that key.

    Every write accepts `notes`: commit metadata, such as the last batch applied, that is committed
    atomically with the rows and persists until overwritten. Concurrent writers are not supported.

    A write shuffles its rows by day unless `arranged` is set, meaning they are already in
    moderately sized partitions. Each task may then write one file per month in its partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month_of: str | None = None,
        order_by: Sequence[str] = (),
        dated_by: str | None = None,
        key: Sequence[str] = (),
        record: Record | None = None,
    ):
        self.spark = spark
        self.path = path
        self.month_of = month_of
        self.order_by = order_by
        self.dated_by = month_of or dated_by
        self.key = list(key)
        self._record = record or Record(spark, f"{path}/versions")

    def exists(self) -> bool:
        return self._current().schema is not None

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return self._current().number

    def notes(self) -> dict:
        return self._current().notes

    def fresh_notes(self) -> dict:
        """Return only the latest commit's notes, which no other job's write can have made stale."""
        return self._current().fresh_notes

    def folders(self) -> dict[int, list[str]]:
        """Return each month partition's Parquet folders, relative to the table path."""
        return {
            month: list(folders) for month, folders in self._current().folders.items()
        }

    def months_changed_since(self, version: int) -> list[int]:
        """Return the month partitions written or emptied after `version`."""
        old = _Version.parse(version, self._record.read(version)).folders
        new = self._current().folders
        return sorted(month for month in old | new if old.get(month) != new.get(month))

    def months_between(self, first_day: date, last_day: date) -> list[int]:
        """Return the existing month partitions that overlap the inclusive date range."""
        first_month = year_month_of(first_day)
        last_month = year_month_of(last_day)
        return [month for month in self.folders() if first_month <= month <= last_month]

    def months_of(self, df: DataFrame) -> list[int]:
        """Return the month partitions that `df` would be written to."""
        if not self.month_of:
            return [NO_MONTH]
        return [month for (month,) in df.select(self._month()).distinct().collect()]

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to `months` before any files are listed."""
        current = self._current()
        if current.schema is None:
            raise MissingTableError(self.path)
        selected = sorted(
            current.folders if months is None else current.folders.keys() & set(months)
        )
        return self._scan(
            current.schema, [current.folders[month] for month in selected]
        )

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Read the rows for `days`, scanning only their month partitions."""
        return self.read(map(self._month_of_day, days)).filter(
            is_on_days(self.dated_by, days)
        )

    def create_if_missing(self, schema: StructType | str) -> None:
        current = self._current()
        if current.schema is None:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._publish(current, schema, folders={}, notes=None)

    def drop_if_exists(self) -> None:
        """Mark the table as dropped. Its files remain and are reported by `unused_folders`."""
        current = self._current()
        if current.schema is not None:
            self._record.write({}, after_version=current.number)

    def note(self, notes: Mapping) -> None:
        """Commit `notes` without changing any rows."""
        current = self._current()
        self._publish(current, current.schema, current.folders, notes)

    def overwrite(
        self, df: DataFrame, notes: Mapping | None = None, *, arranged: bool = False
    ) -> None:
        """Replace the table's data and schema."""
        self._publish(self._current(), df.schema, self._write(df, arranged), notes)

    def replace(
        self,
        df: DataFrame,
        *,
        months: Iterable[int] = (),
        days: Iterable[date] = (),
        notes: Mapping | None = None,
        arranged: bool = False,
    ) -> None:
        """Clear `months` and `days`, then append `df`, which may also contain other dates."""
        current, months, days = self._current(), set(months), set(days)
        if self.dated_by and not self.month_of:
            days = days.union(*map(days_of_month, months - {NO_MONTH}))
        cleared = defaultdict(set)
        for day in days:
            cleared[self._month_of_day(day)].add(day.isoformat())
        folders = {
            month: {
                folder: sorted(cleared[month].union(replaced))
                for folder, replaced in existing.items()
            }
            for month, existing in current.folders.items()
            if month not in months
        }
        schema = current.schema or df.schema
        df = _align_to_schema(df, schema)
        if to_compact := [
            month for month in folders if len(folders[month]) >= MAX_FOLDERS_PER_MONTH
        ]:
            df = self._combined([self._scan(schema, map(folders.pop, to_compact)), df])
        for month, new_folders in self._write(df, arranged and not to_compact).items():
            folders[month] = folders.get(month, {}) | new_folders
        self._publish(current, schema, folders, notes)

    def replace_months(
        self, months: Iterable[int], df: DataFrame, notes: Mapping | None = None
    ) -> None:
        self.replace(df, months=months, notes=notes)

    def append(self, df: DataFrame, notes: Mapping | None = None) -> None:
        self.replace(df, notes=notes)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by old versions and aborted writes, for a retention job to delete.

        Call only while no write is in progress, and let readers of old versions finish first.
        """
        used = {folder for folders in self.folders().values() for folder in folders}
        unused = []
        for name in Folder(self.spark, f"{self.path}/data").names():
            written = {f for (f,) in self._folders_under(f"data/{name}").values()}
            unused += sorted(written - used) if written & used else [f"data/{name}"]
        return [f"{self.path}/{folder}" for folder in unused]

    def _current(self) -> _Version:
        return _Version.parse(*self._record.latest())

    def _month(self) -> Column:
        return coalesce(year_month(self.month_of), lit(NO_MONTH))

    def _month_of_day(self, day: date) -> int:
        return year_month_of(day) if self.month_of else NO_MONTH

    def _scan(
        self, schema: StructType, months: Iterable[Mapping[str, list[str]]]
    ) -> DataFrame:
        """Read the given folders, filtering out replaced days.

        Folders with replaced days or in a keyed table get one scan per write; the rest share one.
        """
        paths = defaultdict(list)
        replaced_days = defaultdict(list)
        for folders in months:
            for folder, days in folders.items():
                write_id = folder.split("/")[1] if days or self.key else None
                paths[write_id].append(f"{self.path}/{folder}")
                replaced_days[write_id] += map(date.fromisoformat, days)
        if not paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        scans = []
        for write_id, days in replaced_days.items():
            df = self.spark.read.schema(schema).parquet(*paths[write_id])
            is_replaced = is_on_days(self.dated_by, days).eqNullSafe(True)
            scans.append(df.filter(~is_replaced) if days else df)
        return self._combined(scans)

    def _combined(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Union `dfs`, keeping the latest row per key if the table has one.

        The first DataFrame is the large base, so it is only anti-joined, not ranked.
        """
        base, *deltas = dfs
        if not self.key or not deltas:
            return reduce(DataFrame.union, dfs)
        indexed_deltas = (
            df.withColumn("_write", lit(index)) for index, df in enumerate(deltas)
        )
        changes = reduce(DataFrame.union, indexed_deltas)
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_write"))
        )
        latest = (
            changes.withColumn("_age", row_num).filter("_age = 1").select(*base.columns)
        )
        return latest.unionByName(base.join(changes, self.key, "left_anti"))

    def _stretch(self) -> Column:
        """Bucket the days that share files: one day each on a cluster, more with fewer cores."""
        days_per_bucket = math.ceil(
            _CORES_FOR_DAILY_FILES / self.spark.sparkContext.defaultParallelism
        )
        return expr(f"(day({self.month_of}) - 1) div {days_per_bucket}")

    def _write(self, df: DataFrame, arranged: bool) -> dict[int, dict[str, list[str]]]:
        folder = f"data/{uuid.uuid4().hex}"
        partition_cols = [MONTH_COLUMN] if self.month_of else []
        if self.month_of and arranged:
            df = df.withColumn(MONTH_COLUMN, self._month())
        elif self.month_of:
            # Unlike repartition, rebalance splits a skewed bucket across as many tasks as needed.
            df = df.withColumns(
                {MONTH_COLUMN: self._month(), "_stretch": self._stretch()}
            )
            df = df.hint("rebalance", MONTH_COLUMN, "_stretch").drop("_stretch")
        if self.order_by:
            df = _sort_within_partitions(df, [*partition_cols, *self.order_by])
        df.write.partitionBy(*partition_cols).parquet(
            f"{self.path}/{folder}", compression="zstd"
        )
        return self._folders_under(folder)

    def _folders_under(self, folder: str) -> dict[int, dict[str, list[str]]]:
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        prefix = f"{MONTH_COLUMN}="
        if not all(name.startswith(prefix) for name in names):
            return {NO_MONTH: {folder: []}}
        return {
            int(name.removeprefix(prefix)): {f"{folder}/{name}": []} for name in names
        }

    def _publish(
        self,
        base_version: _Version,
        schema: StructType,
        folders: Mapping,
        notes: Mapping | None,
    ) -> None:
        fresh_notes = dict(notes or {})
        content = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": base_version.notes | fresh_notes,
            "fresh_notes": fresh_notes,
        }
        self._record.write(content, after_version=base_version.number)


def _sort_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort within partitions, evaluating expression keys once per row instead of per comparison."""
    computed_keys = {key: expr(key) for key in keys if key not in df.columns}
    return (
        df.withColumns(computed_keys).sortWithinPartitions(*keys).drop(*computed_keys)
    )


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate `df` against `schema` and reorder its columns to match.

    Mismatched column names or types are rejected because they would make the table unreadable.
    """
    expected = {field.name: field.dataType.simpleString() for field in schema}
    if dict(df.dtypes) != expected:
        raise ValueError(
            f"the table has columns {expected}, but the rows have {dict(df.dtypes)}"
        )
    return df.select(*schema.names)
