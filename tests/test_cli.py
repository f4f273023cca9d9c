import pytest

from pacesetter.cli import main
from pacesetter.queries.catalog import all_queries
from pacesetter.sources.archive import unpack_files
from pacesetter.sources.tables import read_table
from pacesetter.storage.folder import Folder
from pacesetter.storage.store import Store
from tests.comparing import assert_matches_sql


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys() and all(descriptions.values())


def test_command_exits_when_required_arguments_are_missing(capsys):
    with pytest.raises(SystemExit):
        main(["refresh", "--store", "anywhere"])
    assert "--baskets, --feed" in capsys.readouterr().err


def test_setup_refresh_and_read_end_to_end(spark, small_dir, tmp_path, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    input_args = [
        "--baskets",
        f"{small_dir}/baskets.parquet",
        "--feed",
        f"{small_dir}/market_feed.parquet",
    ]
    main(["setup", *store_args, "--data", small_dir])
    main(["refresh", *store_args, *input_args, "--output", str(tmp_path / "outcome")])
    main(["read", "monthly_reports", *store_args])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "outcome")), "daily_refresh_job", small_dir
    )
    assert "has the highest returns" in capsys.readouterr().out


def test_maintenance_and_quote_commands_run_against_same_store(
    spark, small_dir, tmp_path, capsys
):
    unpack_files(
        read_table(spark, small_dir, "csv_files"),
        Folder(spark, str(tmp_path / "downloads")),
    )
    inputs = {
        "store": tmp_path / "store",
        "downloads": tmp_path / "downloads",
        "baskets": f"{small_dir}/baskets.parquet",
        "feed": f"{small_dir}/market_feed.parquet",
        "pages": f"{small_dir}/quote_pages.parquet",
        "published": f"{small_dir}/published_returns.parquet",
    }
    commands = {
        "onboard": "baskets downloads",
        "seed": "downloads",
        "study": "downloads",
        "backfill": "feed",
        "correct": "feed",
        "compact": "",
        "repair-splits": "published",
        "catch-up": "baskets",
        "page-report": "baskets pages",
        "snapshot": "baskets pages",
        "superseded": "",
    }
    for command, options in commands.items():
        main(
            [
                command,
                *(
                    f"--{option}={inputs[option]}"
                    for option in ["store", *options.split()]
                ),
            ]
        )
    store = Store(spark, str(inputs["store"]))
    output_tables = [
        "prices",
        "monthly_returns",
        "monthly_reports",
        "report_log",
        "page_reports",
        "change_reports",
    ]
    assert [name for name in output_tables if store.table(name).read().isEmpty()] == []
    assert (
        f"{store.prices.folder.path}/000001.append"
        in capsys.readouterr().out.splitlines()
    )
