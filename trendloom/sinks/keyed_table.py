"""A keyed Parquet table that supports upserts, since plain Parquet has no MERGE.

Every write adds a folder under `data/`, then a numbered file under `commits/` that lists the active
folders. Readers use the latest commit, so they never see a partial write, and a micro-batch writes
only its own rows instead of the whole table. Changed keys are merged on read with one aggregation.
Folders of similar age are compacted periodically, so the folder count stays logarithmic in the
number of writes. A compaction that includes the oldest folder drops all tombstones.

Files are sorted for lookups and written in small pages. Parquet's page index then lets a lookup
skip pages without its keys, so a micro-batch's cost scales with the keys it touches, not with the
table size.

Files are never overwritten or deleted: earlier versions stay readable, and `unused_folders` lists
what a retention job can remove. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

from trendloom.storage import Location

log = logging.getLogger(__name__)

# Number of folders at one level that are compacted into a single folder at the next level.
MERGE_FACTOR = 8

# Rows per Parquet page, and the assumed cost of reading one page, expressed in bytes scanned.
_PAGE_ROWS = 1000
_PAGE_BYTES = 32 * 2**10

# Below this page count, a full scan of a folder is faster than page pruning.
_FEW_PAGES = 32

# Spark pushes down individual IN values only up to this threshold, so lookups use multiple lists.
IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
_MAX_IN_LISTS = 100

# For changes up to this size, broadcast their slots (key hashes) to avoid shuffling the base.
_BROADCAST_BYTES = 32 * 2**20

_SLOT_COLUMN = "_slot"
_WRITE_ORDER_COLUMN = "_write_order"
_DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, primary key and per-column merge rules for upserts.

    An upsert overwrites a column unless it is listed in `keep_first`, `add_up` or `keep_greatest`.
    A table without keys only supports full overwrites. `looked_up_by` lists the key columns that a
    job passes to `lookup`, or a single date or timestamp column that it filters on.
    """

    schema: str
    keys: Sequence[str] = ()
    keep_first: Sequence[str] = ()
    add_up: Sequence[str] = ()
    keep_greatest: Sequence[str] = ()
    looked_up_by: Sequence[str] = ()

    def combine(self, column: str) -> Column:
        """Return the aggregate expression that merges `column` across all writes to a key."""
        if column in self.keep_first:
            return F.min_by(column, _WRITE_ORDER_COLUMN)
        if column in self.add_up:
            return F.sum(column)
        if column in self.keep_greatest:
            return F.max(column)
        return F.max_by(column, _WRITE_ORDER_COLUMN)


@dataclass(frozen=True)
class _DataFolder:
    """A data folder. `level` is its compaction level, or None for a full table snapshot."""

    name: str
    level: int | None
    bytes: int = 0

    @property
    def is_large(self) -> bool:
        return self.bytes >= _FEW_PAGES * _PAGE_BYTES


@dataclass(frozen=True)
class _Commit:
    """One version of a table: its folders, oldest first, and the last micro-batch applied."""

    layout: TableLayout
    folders: Sequence[_DataFolder] = ()
    batch: str | None = None

    @classmethod
    def parse(cls, text: str) -> "_Commit":
        fields = json.loads(text)
        folders = [_DataFolder(**folder) for folder in fields["folders"]]
        return cls(TableLayout(**fields["layout"]), folders, fields["batch"])


class KeyedTable:
    """A versioned Parquet table stored at `path`. It is empty until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout | None = None
    ):
        """Open a table. For an existing table, `layout` defaults to the stored layout."""
        self._spark = spark
        self._root = Location(spark, path)
        self.version = self._find_version()
        if layout is None and not self.version:
            raise FileNotFoundError(f"no table has been written to {path}")
        self._head = (
            self._read_commit(self.version) if self.version else _Commit(layout)
        )
        self._layout = layout or self._head.layout
        self._schema = StructType.fromDDL(self._layout.schema)
        self.keys = list(self._layout.keys)
        self._times = [
            key
            for key in self.keys
            if self._schema[key].dataType in (TimestampType(), DateType())
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at `version`, which defaults to the current version.

        If the base is large and the changes are small, unchanged base rows are not shuffled.
        """
        folders = (
            self._head if version is None else self._read_commit(version)
        ).folders
        if (
            len(folders) < 2
            or not folders[0].is_large
            or _size(folders[1:]) > _BROADCAST_BYTES
        ):
            return self._rows(self._scan(folders), folders)
        base = self._scan(folders[:1])
        changes = self._scan(folders[1:])
        changed_slots = F.broadcast(
            changes.select(F.hash(*self.keys).alias(_SLOT_COLUMN)).distinct()
        )
        is_changed = F.hash(*self.keys) == F.col(_SLOT_COLUMN)
        merged = self._rows(
            base.join(changed_slots, is_changed, "left_semi").union(changes), folders
        )
        return self._rows(
            base.join(changed_slots, is_changed, "left_anti"), folders[:1]
        ).union(merged)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on the layout's `looked_up_by` columns.

        Large folders are pruned with a pushed-down filter, unless there are so many keys that a
        full scan is as cheap. If the keys are few enough to broadcast, only matches are shuffled.
        """
        keys = list(self._layout.looked_up_by)
        folders = self._head.folders
        large_folders = [folder for folder in folders if folder.is_large]
        records = self._scan([folder for folder in folders if not folder.is_large])
        if large_folders:
            if self._is_sorted_by_time():
                predicate = _time_range_filter(keys_df, keys[0])
            else:
                predicate = _slot_filter(
                    keys_df, keys, _size(large_folders) // _PAGE_BYTES
                )
            records = records.union(
                self._scan(large_folders, predicate, keys_df.sparkSession)
            )
        return self._rows(
            records.join(keys_df.select(keys).distinct(), keys, "left_semi"), folders
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. A failed write leaves the table unchanged."""
        self._commit([], self._stamp(df), level=None, batch=self._head.batch)

    def upsert(
        self, df: DataFrame, batch: str, replacing: DataFrame | None = None
    ) -> None:
        """Delete the keys in `replacing`, then upsert `df`, which must have one row per key.

        Replaying the last batch, the only one that a stream can retry, is a no-op.
        """
        layout = self._layout
        if not layout.keys:
            raise ValueError("a table without keys takes no upserts")
        if list(self._head.layout.keys) != self.keys:
            raise ValueError(
                f"{self._root} is keyed by {self._head.layout.keys}, not {self.keys}"
            )
        if replacing is not None and (
            layout.keep_first or layout.add_up or layout.keep_greatest
        ):
            raise ValueError(
                "rows can be deleted only where an upsert overwrites every column"
            )
        if self._head.batch == batch:
            log.info("%s has %s already", self._root, batch)
            return

        retained, records = self._head.folders, self._stamp(df)
        if replacing is not None and retained:
            tombstones = replacing.select(*layout.keys).withColumns(
                self._marks(deleted=True)
            )
            records = records.unionByName(tombstones, allowMissingColumns=True)

        # Compaction cascades: if its output fills the next level, that level is compacted too.
        level, num_peers = 0, MERGE_FACTOR - 1
        while [folder.level for folder in retained[-num_peers:]] == [level] * num_peers:
            retained, level = retained[:-num_peers], level + 1
        if level:
            folders = self._head.folders
            # With deletes, also include older folders no larger than the data being compacted.
            has_deletes = replacing is not None
            while (
                has_deletes
                and retained
                and retained[-1].bytes <= _size(folders[len(retained) :])
            ):
                retained = retained[:-1]
            records = self._resolve(
                records.unionByName(self._scan(folders[len(retained) :]))
            )
            if not retained:
                # No older rows remain, so the tombstones can be dropped.
                records = records.filter(~F.col(_DELETED_COLUMN))
                level = None
        self._commit(retained, records, level, batch)

    def compact(self) -> None:
        """Compact the table into one folder without tombstones, so reads need no shuffle."""
        if len(self._head.folders) > 1:
            self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List data folders the current version does not reference. Do not call during a write."""
        in_use = {folder.name for folder in self._head.folders}
        data_dir = self._root / "data"
        return [f"{data_dir}/{name}" for name in data_dir.names() if name not in in_use]

    def _marks(self, deleted: bool) -> dict[str, Column]:
        # Within one write, deletes are ordered before upserts.
        order = 2 * self.version + (0 if deleted else 1)
        return {
            _WRITE_ORDER_COLUMN: F.lit(order).cast("bigint"),
            _DELETED_COLUMN: F.lit(deleted),
        }

    def _stamp(self, df: DataFrame) -> DataFrame:
        return df.select(self._schema.names).withColumns(self._marks(deleted=False))

    def _is_sorted_by_time(self) -> bool:
        return any([key] == list(self._layout.looked_up_by) for key in self._times)

    def _sorted(self, records: DataFrame, level: int | None) -> DataFrame:
        """Sort rows for lookups. Compacted folders are range-partitioned so files don't overlap."""
        keys = self._layout.looked_up_by
        if not keys:
            return records
        if self._is_sorted_by_time():
            sort_col = keys[0]
        else:
            sort_col = _SLOT_COLUMN
            records = records.withColumn(_SLOT_COLUMN, F.hash(*keys))
        partitioned = records if level == 0 else records.repartitionByRange(sort_col)
        return partitioned.sortWithinPartitions(sort_col)

    def _scan(
        self,
        folders: Sequence[_DataFolder],
        condition: Column | None = None,
        spark: SparkSession | None = None,
    ) -> DataFrame:
        schema = f"{self._layout.schema}, {_WRITE_ORDER_COLUMN} bigint, {_DELETED_COLUMN} boolean, {_SLOT_COLUMN} int"
        paths = [f"{self._root}/data/{folder.name}" for folder in folders]
        records = (spark or self._spark).read.schema(schema).parquet(*paths)
        # The optimizer prunes an input that is known to be empty from downstream joins and unions.
        return records.filter(
            F.lit(bool(paths)) if condition is None else condition
        ).drop(_SLOT_COLUMN)

    def _rows(self, records: DataFrame, folders: Sequence[_DataFolder]) -> DataFrame:
        resolved = self._resolve(records) if len(folders) > 1 else records
        return resolved.filter(~F.col(_DELETED_COLUMN)).select(self._schema.names)

    def _resolve(self, records: DataFrame) -> DataFrame:
        layout = self._layout
        value_cols = [name for name in records.columns if name not in layout.keys]
        aggs = (layout.combine(name).alias(name) for name in value_cols)
        return records.groupBy(*layout.keys).agg(*aggs)

    def _commit(
        self,
        retained: Sequence[_DataFolder],
        records: DataFrame,
        level: int | None,
        batch: str | None,
    ) -> None:
        version = self.version + 1
        name = f"{version:012d}-{uuid.uuid4().hex}"
        data_dir = self._root / f"data/{name}"
        writer = self._sorted(records, level).write
        if self._layout.looked_up_by:
            writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(str(data_dir))
        commit = _Commit(
            self._layout, [*retained, _DataFolder(name, level, data_dir.size())], batch
        )
        _commit_file(self._root, version).publish_text(json.dumps(asdict(commit)))
        self.version, self._head = version, commit
        log.info("%s is at version %d", self._root, version)

    def _read_commit(self, version: int) -> _Commit:
        return _Commit.parse(_commit_file(self._root, version).read_text())

    def _find_version(self) -> int:
        """Binary-search the contiguous versions for the latest, to avoid listing every commit."""

        def is_missing(version: int) -> bool:
            return not _commit_file(self._root, version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` holds a keyed table. False for plain Parquet or a missing path."""
    return _commit_file(Location(spark, path), 1).exists()


def load_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read an existing keyed table at `version`, which defaults to the latest version."""
    return KeyedTable(spark, path).read(version)


def save_table(
    df: DataFrame, path: str, layout: TableLayout | None = None
) -> DataFrame:
    """Atomically overwrite the table at `path` with `df` and read it back."""
    schema_ddl = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
    table = KeyedTable(df.sparkSession, path, layout or TableLayout(schema_ddl))
    table.replace(df)
    return table.read()


def _commit_file(root: Location, version: int) -> Location:
    return root / f"commits/{version:012d}.json"


def _size(folders: Sequence[_DataFolder]) -> int:
    return sum(folder.bytes for folder in folders)


def _time_range_filter(df: DataFrame, time_col: str) -> Column:
    """Build a filter on the range of `time_col` in `df`, with literal bounds to allow pushdown."""
    if df.schema[time_col].dataType == DateType():
        bounds = df.select(
            F.unix_date(F.min(time_col)), F.unix_date(F.max(time_col))
        ).first()
        return F.col(time_col).between(
            *(F.date_from_unix_date(F.lit(b).cast("int")) for b in bounds)
        )
    bounds = df.select(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return F.col(time_col).between(
        *(F.timestamp_micros(F.lit(b).cast("bigint")) for b in bounds)
    )


def _slot_filter(df: DataFrame, keys: Sequence[str], pages: int) -> Column:
    """Build an IN filter on the key hashes in `df`, or a literal true if there are too many."""
    chunk_size = max(int(df.sparkSession.conf.get(IN_FILTER_THRESHOLD_KEY)), 1)
    max_slots = min(pages, chunk_size * _MAX_IN_LISTS)
    slots = (
        df.select(F.hash(*keys))
        .distinct()
        .limit(max_slots + 1)
        .toArrow()[0]
        .to_pylist()
    )
    if len(slots) > max_slots:
        return F.lit(True)
    in_lists = (
        ", ".join(map(str, slots[i : i + chunk_size]))
        for i in range(0, len(slots), chunk_size)
    )
    return F.expr(
        " OR ".join(f"{_SLOT_COLUMN} IN ({values})" for values in in_lists) or "false"
    )
