import pytest
from pyspark.sql.functions import expr, input_file_name, trunc

from pacesetter import schemas
from pacesetter.session import session_settings
from pacesetter.storage.folder import Folder
from pacesetter.storage.scratch import materialize
from pacesetter.storage.table import MAX_FOLDERS, SchemaMismatch, StoredTable
from tests.comparing import assert_same_rows, collect_rows
from tests.interruptions import fail_first_task_attempts
from tests.samples import day, dividends, snapshots

JANUARY = ("A", day("2024-01-15"), 1.0)
FEBRUARY = ("A", day("2024-02-15"), 2.0)
UNDATED = ("A", None, 3.0)
CORRECTED_ROW = ("A", day("2024-02-20"), 9.0)


@pytest.fixture(params=["written", "inherited"])
def table(request, spark, tmp_path):
    """Return a three-row table, either populated by an append or backed by an external dataset read in place."""
    df = dividends(JANUARY, FEBRUARY, UNDATED)
    source_path = None
    if request.param == "inherited":
        source_path = str(tmp_path / "origin")
        df.write.parquet(source_path)
    table = StoredTable(
        Folder(spark, str(tmp_path / "a table")),
        schemas.DIVIDENDS,
        "snap_date",
        source_path,
    )
    if source_path is None:
        table.append(df)
    return table


def test_append_is_idempotent_per_label(table):
    table.append(dividends(CORRECTED_ROW), "run-1")
    assert collect_rows(table.append(dividends(JANUARY), "run-1")) == [CORRECTED_ROW]
    assert_same_rows(table.read(), [JANUARY, FEBRUARY, UNDATED, CORRECTED_ROW])


def test_self_overwrite_preserves_snapshot_isolation(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("amount > 1"))
    assert_same_rows(table.read(), [FEBRUARY, UNDATED])
    assert_same_rows(snapshot_df, [JANUARY, FEBRUARY, UNDATED])


def test_replace_months_preserves_other_partitions(table):
    table.replace_months(dividends(CORRECTED_ROW))
    assert_same_rows(table.read(), [JANUARY, CORRECTED_ROW, UNDATED])
    assert collect_rows(table.read([day("2024-02-01")])) == [CORRECTED_ROW]
    assert collect_rows(table.read([])) == []


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "amount", expr("IF(amount = 2, raise_error('disk full'), amount)")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, "run-1")
    assert table.written("run-1") is None
    assert_same_rows(table.read(), [JANUARY, FEBRUARY, UNDATED])


def test_task_retry_does_not_duplicate_rows(store):
    df = snapshots(("A", "2024-01-01", 0.1), ("B", "2024-01-01", 0.2)).coalesce(2)
    assert_same_rows(store.return_snapshots.append(fail_first_task_attempts(df)), df)


def test_read_ignores_files_without_manifest(store, monkeypatch):
    store.dividends.create()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write_text", lambda *_: 1 / 0)
        store.dividends.append(dividends(JANUARY), "run-1")
    assert collect_rows(store.dividends.read()) == []
    store.dividends.append(dividends(UNDATED), "run-2")
    store.dividends.append(dividends(FEBRUARY), "run-1")
    assert_same_rows(store.dividends.read(), [FEBRUARY, UNDATED])


def test_reads_legacy_table_without_manifests(spark, tmp_path):
    for name, rows in {
        "000001.append.run-1": [JANUARY, FEBRUARY],
        "000003.replace-months": [CORRECTED_ROW],
    }.items():
        df = dividends(*rows).withColumn("stored_month", trunc("snap_date", "month"))
        df.write.partitionBy("stored_month").parquet(str(tmp_path / name))
    table = StoredTable(Folder(spark, str(tmp_path)), schemas.DIVIDENDS, "snap_date")
    table.append(dividends(UNDATED), "run-1")
    assert_same_rows(table.read(), [JANUARY, CORRECTED_ROW])


def test_replace_keys_writes_only_replacement_rows_and_survives_compaction(
    table, monkeypatch
):
    monkeypatch.setattr("pacesetter.storage.table.MAX_FOLDERS", 4)
    unrelated_row = ("B", day("2024-02-01"), 5.0)
    table.append(dividends(unrelated_row))
    for amount in range(6):
        replacement_rows = [(*CORRECTED_ROW[:2], float(amount)), ("A", None, -1.0)]
        assert_same_rows(
            table.replace_keys(dividends(*replacement_rows)), replacement_rows
        )
        assert_same_rows(table.read(), [JANUARY, unrelated_row, *replacement_rows])
    table.append(dividends(FEBRUARY))
    assert_same_rows(
        table.read_keys(dividends(FEBRUARY)), [FEBRUARY, replacement_rows[0]]
    )


def test_filesystem_calls_per_read_stay_constant_as_writes_accumulate(
    store, monkeypatch
):
    table = store.return_snapshots
    original_locate = Folder._locate
    calls = []

    def count_calls_per_read() -> int:
        calls.clear()
        with monkeypatch.context() as patch:
            patch.setattr(
                Folder,
                "_locate",
                lambda *args: calls.append(1) or original_locate(*args),
            )
            table.read()
        return len(calls)

    call_counts = set()
    for i in range(30):
        table.append(snapshots(("A", "2024-01-01", float(i))).coalesce(1))
        call_counts.add(count_calls_per_read())
    assert len(call_counts) == 1 and len(table.read().inputFiles()) <= MAX_FOLDERS
    assert_same_rows(
        table.read().select("return_frac"), [(float(i),) for i in range(30)]
    )
    assert_same_rows(table.appended(), table.read())


def test_only_folders_without_current_rows_are_superseded(store):
    table = store.dividends
    table.append(dividends(UNDATED))
    table.replace(dividends(JANUARY, FEBRUARY))
    table.replace_months(dividends(CORRECTED_ROW))
    assert [
        path.removeprefix(f"{table.folder.path}/") for path in table.superseded()
    ] == [
        "000001.append",
        "000002.replace/stored_month=2024-02-01",
    ]


def test_duplicates_of_one_key_are_written_by_multiple_tasks(spark, store):
    duplicates_df = spark.range(0, 8_000, numPartitions=8).selectExpr(
        "'A' ticker", "DATE '2024-01-15' snap_date", "1D amount"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        written_df = store.dividends.append(duplicates_df)
    rows_per_file = [
        count
        for _, count in collect_rows(written_df.groupBy(input_file_name()).count())
    ]
    assert sum(rows_per_file) == 8_000 and max(rows_per_file) <= 2_000


def test_read_by_month_prunes_other_partitions(store):
    store.dividends.append(dividends(JANUARY, FEBRUARY, UNDATED))
    (file,) = store.dividends.read([day("2024-02-01")]).inputFiles()
    assert "2024-02-01" in file


@pytest.mark.parametrize(
    "columns",
    [
        ["ticker", "snap_date"],
        ["ticker", "snap_date", "amount", "1 AS extra"],
        ["ticker", "snap_date", "string(amount) AS amount"],
        ["ticker", "timestamp(snap_date) AS snap_date", "amount"],
    ],
)
def test_append_rejects_schema_mismatch(store, columns):
    with pytest.raises(SchemaMismatch):
        store.dividends.append(dividends(JANUARY).selectExpr(*columns))
    assert store.dividends.version() == 0


def test_append_resolves_columns_by_name_and_widens_types(store):
    store.dividends.append(
        dividends(JANUARY).selectExpr("float(amount) AS amount", "snap_date", "ticker")
    )
    assert collect_rows(store.dividends.read()) == [JANUARY]


def test_create_rejects_existing_folder_with_different_schema(store):
    store.dividends.create()
    with pytest.raises(SchemaMismatch):
        StoredTable(store.dividends.folder, schemas.PRICES).create()


def test_append_rejects_path_traversal_in_label(store):
    with pytest.raises(ValueError, match="label"):
        store.dividends.append(dividends(JANUARY), "../elsewhere")


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session_settings(spark, settings):
        materialized_df = materialize(dividends(JANUARY), "test")
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert collect_rows(materialized_df) == [JANUARY]
