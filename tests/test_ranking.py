import pytest

from pacesetter import schemas
from pacesetter.operators import ranking, reports
from pacesetter.operators.baskets import build_universe
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import NAN, baskets, day, make_df


def entries(baskets_df, returns: dict):
    rows = [
        (ticker, "2024-04-01", return_pct) for ticker, return_pct in returns.items()
    ]
    return ranking.entries(
        build_universe(baskets_df),
        make_df("ticker STRING, report_month DATE, return_pct DOUBLE", rows),
    )


@pytest.mark.parametrize(
    ("returns", "leader", "contenders"),
    [
        ({"C": NAN, "B": 5.0, "A": 5.0}, "B", 2),
        ({"C": None, "B": -7.0, "A": -3.0}, "A", 2),
    ],
)
def test_leader_has_highest_valid_return_with_ties_broken_by_basket_order(
    returns, leader, contenders
):
    leaders_df = ranking.leaders(entries(baskets(["C", "B", "A", "B"]), returns))
    assert collect_rows(leaders_df.select("leader", "contenders")) == [
        (leader, contenders)
    ]


def test_leader_uses_unrounded_returns_and_ranks_use_rounded_returns():
    entries_df = entries(baskets(["A", "B"]), {"A": 5.001, "B": 5.004})
    assert ranking.leaders(entries_df).first().leader == "B"
    assert_same_rows(
        ranking.build_leaderboard(entries_df).select("ticker", "rank"),
        [("A", 1), ("B", 2)],
    )


def test_report_names_unmapped_leader_and_escapes_html():
    mapping = [("A", "replaced"), ("B", None), ("A", "S&P <500>")]
    baskets_df = make_df(schemas.BASKETS, [(1, ["B.XQ", "A.XQ", "TOP.Q"], mapping)])
    report = reports.monthly_reports(
        entries(baskets_df, {"A.XQ": 5.1, "B.XQ": -0.004, "TOP.Q": 25.0})
    ).first()
    assert (report.subject, report.listed) == ("TOP has the highest returns", 2)
    assert report.body == (
        "<h3>Today's leader is TOP at 25.0.</h3><br />Summary:<br />"
        '<table border="1"><thead><tr><th></th><th>A</th><th>B</th></tr></thead>'
        "<tbody><tr><th>YTD</th><td>5.1</td><td>0.0</td></tr>"
        "<tr><th>Desc</th><td>S&amp;P &lt;500&gt;</td><td></td></tr></tbody></table>"
    )


def test_month_without_leader_ends_streak():
    leader_rows = [
        (1, f"2024-0{month}-01", leader)
        for month, leader in {1: "A", 2: "A", 4: "A", 5: "B"}.items()
    ]
    streaks_df = ranking.find_leader_streaks(
        make_df("basket_id LONG, report_month DATE, leader STRING", leader_rows)
    )
    assert_same_rows(
        streaks_df.select("first_month", "leader", "months", "previous_leader"),
        [
            (day("2024-01-01"), "A", 2, None),
            (day("2024-04-01"), "A", 1, "A"),
            (day("2024-05-01"), "B", 1, "A"),
        ],
    )
