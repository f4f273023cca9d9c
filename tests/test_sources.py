"""Tests for CSV downloads and basket files. All data is synthetic, and malformed lines are intentional."""

import pytest

from pacesetter import schemas
from pacesetter.sources import archive
from pacesetter.sources.baskets import read_baskets
from pacesetter.storage.folder import Folder
from tests.comparing import collect_rows
from tests.samples import day, make_df


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "my downloads"))


def unpack(folder, files: dict[str, str]) -> None:
    archive.unpack_files(make_df(schemas.CSV_FILES, list(files.items())), folder)


def test_unpack_preserves_bytes_and_prevents_path_traversal(folder, tmp_path):
    content = "﻿Date\r\né😀\n"
    unpack(
        folder,
        {
            "history/A.csv.gz": content,
            "../escaped.csv": "x",
            f"{tmp_path}/absolute.csv": "x",
        },
    )
    (file,) = (path for path in tmp_path.rglob("*") if path.is_file())
    assert (file.name, file.read_bytes()) == ("A.csv.gz", content.encode())


def test_reads_single_basket_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "funds.yaml").write_text(
        "tickers: ['ON.XQ', 'B.XQ']\n\nmapping:\n    ON: S&P Index\n"
    )
    assert collect_rows(read_baskets(spark, f"{tmp_path}/funds.yaml")) == [
        (1, ["ON.XQ", "B.XQ"], [{"symbol": "ON", "description": "S&P Index"}])
    ]


def test_json_baskets_require_unique_ids(spark, tmp_path):
    (tmp_path / "good.json").write_text(
        '[{"basket_id": 7, "tickers": ["A"]},\n {"tickers": []}]'
    )
    (tmp_path / "more.json").write_text('{"basket_id": 7, "tickers": ["B"]}')
    assert collect_rows(read_baskets(spark, f"{tmp_path}/good.json")) == [
        (7, ["A"], None),
        (1, [], None),
    ]
    with pytest.raises(ValueError, match="id 7"):
        read_baskets(spark, f"{tmp_path}/*.json")
