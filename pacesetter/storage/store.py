"""The data store maintained by batch and streaming jobs, with all tables under one root folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pacesetter import schemas
from pacesetter.storage.folder import Folder
from pacesetter.storage.scratch import create_scratch_folder
from pacesetter.storage.table import SCHEMA_FILE, StoredTable


class _TableDescriptor:
    """Declares a table in the store. Its folder is named after the attribute."""

    def __init__(self, schema: StructType, dated_by: str | None = None):
        self.schema = schema
        self.dated_by = dated_by

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, store: Store, owner: type) -> StoredTable:
        if store is None:
            return self
        return StoredTable(
            store.folder / self.name,
            self.schema,
            self.dated_by,
            store.origins.get(self.name),
        )


class Store:
    """A folder of tables. It holds no state in memory, so a new `Store` on the same folder is equivalent to a restart.

    Args:
        spark: the Spark session.
        path: the store's root folder.
        origins: maps table names to existing Parquet datasets that provide their initial data. The datasets are read
            in place, so those tables are shallow clones that use no storage until they change.
    """

    # Market history.
    prices = _TableDescriptor(schemas.PRICES, dated_by="snap_date")
    dividends = _TableDescriptor(schemas.DIVIDENDS, dated_by="snap_date")
    return_snapshots = _TableDescriptor(schemas.RETURN_SNAPSHOTS)

    # Archived history of funds that are no longer in any basket.
    archived_prices = _TableDescriptor(schemas.PRICES)
    archived_dividends = _TableDescriptor(schemas.DIVIDENDS)

    # Staging.
    load_prices = _TableDescriptor(schemas.STAGED_PRICES)
    load_dividends = _TableDescriptor(schemas.STAGED_DIVIDENDS)

    # Quarantined rows.
    undated_prices = _TableDescriptor(schemas.STAGED_PRICES)
    undated_dividends = _TableDescriptor(schemas.STAGED_DIVIDENDS)
    unusable_prices = _TableDescriptor(schemas.PRICES)
    rejected_lines = _TableDescriptor(schemas.REJECTED_LINES)
    unreadable_pages = _TableDescriptor(schemas.UNREADABLE_PAGES)

    # Derived from the history.
    month_ends = _TableDescriptor(schemas.CLOSES)
    last_logged = _TableDescriptor(schemas.RETURN_SNAPSHOTS)
    last_changes = _TableDescriptor(schemas.RETURN_SNAPSHOTS)
    monthly_returns = _TableDescriptor(schemas.MONTHLY_RETURNS, dated_by="report_month")
    day_versions = _TableDescriptor(schemas.DAY_VERSIONS, dated_by="snap_date")
    monthly_bars = _TableDescriptor(schemas.MONTHLY_BARS, dated_by="month")
    current_quotes = _TableDescriptor(schemas.PAGE_RETURNS)
    page_leaders = _TableDescriptor(schemas.PAGE_LEADERS)
    snapshot_changes = _TableDescriptor(schemas.SNAPSHOT_CHANGES)
    fetch_sessions = _TableDescriptor(schemas.FETCH_SESSIONS)

    # Reports, ready to be sent.
    monthly_reports = _TableDescriptor(schemas.MONTHLY_REPORTS)
    month_closings = _TableDescriptor(schemas.MONTH_CLOSINGS)
    page_reports = _TableDescriptor(schemas.PAGE_REPORTS)
    change_reports = _TableDescriptor(schemas.CHANGE_REPORTS)
    report_log = _TableDescriptor(schemas.REPORT_LOG)

    # Run state and audit records, used to resume after a restart.
    refresh_openings = _TableDescriptor(schemas.LAST_DATES)
    refresh_starts = _TableDescriptor(schemas.READ_STARTS)
    refresh_files = _TableDescriptor(schemas.LANDED_FILES)
    refresh_outcomes = _TableDescriptor(schemas.REFRESH_OUTCOMES)
    pull_comparisons = _TableDescriptor(schemas.PULL_COMPARISONS)
    compacted_keys = _TableDescriptor(schemas.COMPACTED_KEYS)
    pending_splits = _TableDescriptor(schemas.UNIT_SPLITS)
    unit_splits = _TableDescriptor(schemas.UNIT_SPLITS)

    def __init__(
        self, spark: SparkSession, path: str, origins: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.streams = self.folder / "streams"
        self.origins = dict(origins or {})

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, origins: Mapping[str, str] | None = None
    ) -> Store:
        """Create a temporary store for a dry run. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "store").path, origins)

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of all declared tables."""
        return [
            name
            for name, member in vars(cls).items()
            if isinstance(member, _TableDescriptor)
        ]

    def table(self, name: str) -> StoredTable:
        """Look up a table by name."""
        if name not in self.table_names():
            raise KeyError(f"a store has no table {name!r}")
        return getattr(self, name)

    def superseded(self) -> list[str]:
        """Return the `StoredTable.superseded` paths of all tables, including the streams' state tables."""
        tables = [self.table(name) for name in self.table_names()]
        for schema_file in self.streams.glob(f"*/*/{SCHEMA_FILE}"):
            tables.append(
                StoredTable(
                    self.streams / schema_file.removesuffix(SCHEMA_FILE), StructType()
                )
            )
        return [path for table in tables for path in table.superseded()]
