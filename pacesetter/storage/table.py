"""A Parquet table with atomic writes.

Plain Parquet has no MERGE or DELETE, and Spark can't overwrite a folder that it is reading. So every write goes to
a new numbered folder, and is committed once a manifest references it (see `manifest`):

    prices/000001.append/stored_month=2024-03-01/part-...parquet
    prices/000002.append.2024-04-29/stored_month=2024-04-01/part-...parquet

Rows are never updated in place or deleted. An interrupted write loses no data, and a DataFrame that was read before
a write keeps its snapshot of the table. Concurrent writers are not supported.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id
from pyspark.sql.types import StructType

from pacesetter.functions.dates import month_start
from pacesetter.operators.skew import salted_join
from pacesetter.operators.unions import union_all
from pacesetter.storage.folder import Folder
from pacesetter.storage.manifest import (
    APPEND,
    MERGE,
    MERGE_ALL,
    PARTITION,
    REPLACE,
    REPLACE_KEYS,
    REPLACE_MONTHS,
    Batch,
    Manifest,
    Manifests,
)

SCHEMA_FILE = "_schema.txt"

# A partition that reaches this many folders is compacted before the next write.
MAX_FOLDERS = 8

Months = Collection[dt.date] | None

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]*")

# Spark's partition value for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Writes known to span at most this many months skip the shuffle.
_FEW_MONTHS = 6

# For each declared type, the source types that can be upcast to it without loss.
_UPCAST_SOURCE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaMismatch(ValueError):
    """Raised when a DataFrame or the stored files don't match the table's declared schema."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


class StoredTable:
    """A versioned Parquet table stored in a folder.

    A write may have a *label*, such as a run or micro-batch id, that acts as an idempotency key. Each label is
    committed at most once, so a retried job skips the writes it has already completed.

    Args:
        folder: the table's location.
        schema: the table's schema. `replace_keys` upserts on `ticker` if present, and otherwise on `basket_id`.
        dated_by: a date column used to partition the files by month. Requires a `ticker` column.
        origin: an existing Parquet dataset that provides the initial data. It is read in place and never modified.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        dated_by: str | None = None,
        origin: str | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.dated_by = dated_by
        self.origin = origin
        self._manifests = Manifests(folder)

    def create(self) -> None:
        """Create the table or, if it already exists, verify that it has the declared schema."""
        declared_schema = self.schema.simpleString()
        stored_schema = self.folder.read_text(SCHEMA_FILE)
        if stored_schema is None:
            self._manifests.folder.create()
            self.folder.write_text(SCHEMA_FILE, declared_schema)
        elif stored_schema != declared_schema:
            raise SchemaMismatch(
                f"{self.folder.path} holds {stored_schema}, not {declared_schema}"
            )

    def version(self) -> int:
        """Return the number of the latest committed write, or 0 if there is none."""
        return self._manifests.latest().batch.number

    def last_label(self) -> str:
        """Return the label of the latest labelled write, or "" if there is none."""
        return next(
            (
                manifest.batch.label
                for manifest in self._manifests.since(0)
                if manifest.batch.label
            ),
            "",
        )

    def written(self, label: str) -> DataFrame | None:
        """Return the rows written under a label, or None if no such write was committed."""
        batch = label and self._manifests.labelled(label)
        return self._scan([batch.name]) if batch else None

    def appended(self, since: int = 0) -> DataFrame | None:
        """Return the rows appended after version `since`, or None if they can no longer be read incrementally.

        That happens if rows have also been replaced since that version, or if superseded folders have been deleted.
        """
        batches = [
            entry.batch
            for entry in self._manifests.since(since)
            if entry.batch.mode not in (MERGE, MERGE_ALL)
        ]
        if all(
            batch.mode == APPEND and (self.folder / batch.name).exists()
            for batch in batches
        ):
            return self._scan([batch.name for batch in batches])
        return None

    def months_changed(self, since: int) -> list[dt.date] | None:
        """Return the months written after a version, or None if the table is unpartitioned or was fully overwritten."""
        partitions = set()
        for batch, _, folders, _ in self._manifests.since(since):
            if batch.mode == REPLACE or not self.dated_by:
                return None
            partitions.update(
                partition
                for partition, paths in folders.items()
                if Batch.parse(paths[-1]) == batch
            )
        return sorted(map(dt.date.fromisoformat, partitions - {_NULL_PARTITION}))

    def months_of(self, df: DataFrame) -> list[dt.date]:
        """Return the month partitions that `df` spans. Only one row per month is collected to the driver."""
        return sorted(
            month
            for (month,) in df.select(month_start(self.dated_by))
            .dropna()
            .distinct()
            .collect()
        )

    def read(self, months: Months = None) -> DataFrame:
        """Read the table's current snapshot. If `months` is given, only those partitions are scanned."""
        return self._read(
            self._manifests.latest(), None if months is None else list(map(str, months))
        )

    def read_keys(self, df: DataFrame, months: Months = None) -> DataFrame:
        """Read the current rows that `replace_keys(df)` would replace. If given, `months` must cover all of `df`."""
        keys_df = self._with_partition(df).select(self._key).distinct()
        return salted_join(
            self._with_partition(self.read(months)), keys_df, self._key, "left_semi"
        ).drop(PARTITION)

    def superseded(self) -> list[str]:
        """Return the paths of fully superseded folders. They are safe to delete only when all jobs have completed."""
        active_folders = {
            folder
            for folders in self._manifests.latest().folders.values()
            for folder in folders
        }
        active_batches, last_label, stale_folders = (
            set(map(Batch.parse, active_folders)),
            self.last_label(),
            [],
        )
        for batch, *_ in self._manifests.since(0):
            if batch in active_batches:
                stale_folders += (
                    set(self.folder.glob(f"{batch.name}/{PARTITION}=*"))
                    - active_folders
                )
            elif not batch.label or batch.label != last_label:
                stale_folders += self.folder.glob(batch.name)
        return [(self.folder / folder).path for folder in sorted(stale_folders)]

    def check(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table's column order and types. Raises `SchemaMismatch` if it is incompatible."""
        actual_types = dict(df.dtypes)
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if sorted(df.columns) != sorted(expected_types):
            raise SchemaMismatch(
                f"{self.folder.path} needs the columns {list(expected_types)}, not {df.columns}"
            )
        for name, dtype in expected_types.items():
            if actual_types[name] != dtype and actual_types[
                name
            ] not in _UPCAST_SOURCE_TYPES.get(dtype, ()):
                raise SchemaMismatch(
                    f"{self.folder.path} needs {name} as {dtype}, not as {actual_types[name]}"
                )
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in expected_types.items()
            )
        )

    def append(
        self, df: DataFrame, label: str = "", months: Months = None
    ) -> DataFrame:
        """Append `df` and return the written rows. Passing the `months` that it spans can avoid a shuffle."""
        return self._write(df, APPEND, label, months)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df` and return the written rows. `df` may be derived from the table itself."""
        return self._write(df, REPLACE, label, None)

    def replace_months(
        self, df: DataFrame, label: str = "", months: Months = None
    ) -> DataFrame:
        """Like `append`, but overwrite each month partition present in `df` (dynamic partition overwrite)."""
        if self.dated_by is None:
            raise ValueError(f"{self.folder.path} is not partitioned by month")
        return self._write(df, REPLACE_MONTHS, label, months)

    def replace_keys(
        self, df: DataFrame, label: str = "", months: Months = None
    ) -> DataFrame:
        """Like `append`, but upsert: replace all rows with the same key and, in a partitioned table, the same month.

        Only `df` is written (merge-on-read). Reads filter out the replaced rows until their partition is compacted.
        """
        return self._write(df, REPLACE_KEYS, label, months)

    def _write(self, df: DataFrame, mode: str, label: str, months: Months) -> DataFrame:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '-' and '_': {label!r}"
            )
        if (committed_df := self.written(label)) is not None:
            return committed_df
        df = self.check(df)
        self.create()
        manifest = self._merge_crowded(self._manifests.latest())
        new_manifest = self._add_batch(
            manifest,
            df,
            mode,
            label,
            spread=months is None or len(months) > _FEW_MONTHS,
        )
        return self._scan([] if new_manifest is manifest else [new_manifest.batch.name])

    def _add_batch(
        self,
        manifest: Manifest,
        df: DataFrame,
        mode: str,
        label: str,
        spread: bool,
        merged: Collection[str] = (),
    ) -> Manifest:
        """Write and commit a batch. The commit is skipped for an unlabelled write that changes no partition."""
        batch = Batch(manifest.batch.number + 1, mode, label)
        while (self.folder / batch.name).exists():
            batch = batch._replace(number=batch.number + 1)
        target = self.folder / batch.name
        writer = (
            self._by_month(df, spread).write.partitionBy(PARTITION)
            if self.dated_by
            else df.write
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(target.path)
        written_folders = (
            self.folder.glob(f"{batch.name}/{PARTITION}=*")
            if self.dated_by
            else [batch.name]
        )
        if not (written_folders or label or mode == REPLACE):
            target.remove_if_empty()
            return manifest
        new_manifest = manifest.after(batch, written_folders, merged)
        self._manifests.commit(new_manifest)
        return new_manifest

    def _merge_crowded(self, manifest: Manifest) -> Manifest:
        """Compact the smaller appends of each partition at the folder limit. One with upserts needs a full rewrite."""
        to_compact = {
            partition: paths
            for partition, paths in manifest.folders.items()
            if len(paths) >= MAX_FOLDERS
        }
        to_rewrite = [
            partition
            for partition, paths in to_compact.items()
            if any(map(_is_replace_keys_batch, paths))
        ]
        small_folders = [
            folder
            for partition in to_compact.keys() - to_rewrite
            for folder in sorted(
                to_compact[partition], key=lambda name: -(self.folder / name).size()
            )[MAX_FOLDERS // 2 :]
        ]
        if to_rewrite:
            manifest = self._add_batch(
                manifest, self._read(manifest, to_rewrite), MERGE_ALL, "", spread=True
            )
        if small_folders:
            df = (
                self._scan(small_folders)
                if self.dated_by
                else self._scan(small_folders).hint("rebalance")
            )
            manifest = self._add_batch(
                manifest, df, MERGE, "", spread=True, merged=small_folders
            )
        return manifest

    def _by_month(self, df: DataFrame, spread: bool) -> DataFrame:
        """Add the month partition column and sort for writing, range-partitioning first if `spread` is set.

        Each task writes one file per month, so range partitioning avoids small files when the data spans many months.
        Ranges are sampled to be of equal size, and the source partition id breaks ties, so even duplicates of one key
        are distributed. Sorting keeps each ticker's rows for a month contiguous for downstream aggregations.
        """
        sort_cols = [PARTITION, "ticker", self.dated_by]
        df = df.withColumn(PARTITION, month_start(self.dated_by))
        if spread:
            df = (
                df.withColumn("source", spark_partition_id())
                .repartitionByRange(*sort_cols, "source")
                .drop("source")
            )
        return df.sortWithinPartitions(*sort_cols)

    def _read(self, manifest: Manifest, partitions: Sequence[str] | None) -> DataFrame:
        """Read a manifest's snapshot, filtering out rows that later upserts replaced.

        A folder's layer is the number of upserts to its partition, up to and including that folder's write.
        """
        folders_by_layer = defaultdict(list)
        upserts_by_layer = defaultdict(list)
        for partition in manifest.folders if partitions is None else partitions:
            layer = 0
            for folder in manifest.folders.get(partition, []):
                if _is_replace_keys_batch(folder):
                    layer += 1
                    upserts_by_layer[layer].append(folder)
                folders_by_layer[layer].append(folder)
        layer_dfs = {
            layer: self._scan(folders) for layer, folders in folders_by_layer.items()
        }
        if self.origin is not None and manifest.rewritten is not None:
            layer_dfs[-1] = self._read_origin(partitions, manifest.rewritten)
        if not upserts_by_layer:
            return union_all(layer_dfs.values()) if layer_dfs else self._scan([])
        upserts_df = self._layered(
            {layer: self._scan(folders) for layer, folders in upserts_by_layer.items()}
        )
        latest_layer_df = upserts_df.groupBy(self._key).agg(
            F.max("layer").alias("newest")
        )
        current_df = salted_join(
            self._layered(layer_dfs), latest_layer_df, self._key, "left"
        ).filter("(layer < newest) IS NOT TRUE")
        return current_df.select(*self.schema.names)

    @property
    def _key(self) -> list[str]:
        return ["ticker" if "ticker" in self.schema.names else "basket_id", PARTITION]

    def _partition(self) -> Column:
        return (
            coalesce(month_start(self.dated_by).cast("string"), lit(_NULL_PARTITION))
            if self.dated_by
            else lit("")
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION, self._partition())

    def _layered(self, layer_dfs: Mapping[int, DataFrame]) -> DataFrame:
        return self._with_partition(
            union_all(
                df.withColumn("layer", lit(layer)) for layer, df in layer_dfs.items()
            )
        )

    def _read_origin(
        self, partitions: Sequence[str] | None, rewritten_partitions: Sequence[str]
    ) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.origin)
        if partitions is not None:
            df = df.filter(self._partition().isin(*partitions))
            if self.dated_by and partitions and _NULL_PARTITION not in partitions:
                df = df.filter(f"{self.dated_by} >= DATE '{min(partitions)}'")
        return (
            df.filter(~self._partition().isin(*rewritten_partitions))
            if rewritten_partitions
            else df
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*((self.folder / folder).path for folder in folders))


def _is_replace_keys_batch(folder: str) -> bool:
    return Batch.parse(folder).mode == REPLACE_KEYS
