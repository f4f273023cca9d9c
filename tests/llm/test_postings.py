from itertools import permutations

import pytest

from pacesetter.llm.postings import generate_candidate_pairs
from tests.comparing import assert_same_rows
from tests.llm.corpus import get_physical_plan
from tests.samples import make_df


@pytest.mark.usefixtures("as_if_large")
def test_long_posting_list_is_salted_and_yields_each_cross_side_pair_once():
    sides_by_list = {1: [5] * 30 + [2, 7, 7], 2: [5, 5], 3: [1, 2], 4: [9]}
    postings = [
        (list_id, side) for list_id, sides in sides_by_list.items() for side in sides
    ]
    rows = [
        (node, list_id, side, node % 3 > 0)
        for node, (list_id, side) in enumerate(postings)
    ]
    pairs_df = generate_candidate_pairs(
        make_df("node BIGINT, list BIGINT, side BIGINT, indexed BOOLEAN", rows)
    )
    expected = [
        (left_node, right_node)
        for (left_node, left_list, left_side, indexed), (
            right_node,
            right_list,
            right_side,
            _,
        ) in permutations(rows, 2)
        if indexed and left_list == right_list and left_side != right_side
    ]
    assert_same_rows(
        pairs_df.selectExpr("one.node AS one", "other.node AS other"), expected
    )
    assert "salt" in get_physical_plan(pairs_df)
