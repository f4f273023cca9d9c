import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pacesetter.llm.arrays import rebatch_by_weight, from_blobs, split_words, to_blobs
from pacesetter.llm.links import to_star_edges, find_connected_components
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import connected_components, words_of
from tests.samples import make_df

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c é")))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.vocabulary.take(words.codes).to_pylist() == [
        word for text in texts for word in words_of(text)
    ]


@no_deadline
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(1, 12)), min_size=1),
    st.integers(1, 5),
)
def test_rebatching_is_bounded_and_independent_of_input_batch_size(
    rows, input_batch_size
):
    table = pa.table(list(zip(*sorted(rows))), names=["key", "weight"])
    batches, expected = (
        list(rebatch_by_weight(table.to_batches(size), "weight", 10, "key"))
        for size in (input_batch_size, None)
    )
    assert batches == expected and pa.Table.from_batches(batches) == table
    assert all(
        len(batch) == 1 or sum(batch["weight"].to_pylist()) <= 10 for batch in batches
    )
    for previous, current in zip(batches, batches[1:]):
        key = current["key"][0].as_py()
        assert (
            previous["key"][-1].as_py() != key
            or sum(weight for row_key, weight in rows if row_key == key) > 10
        )


def test_from_blobs_respects_slice_offsets():
    values, lengths = from_blobs(
        to_blobs(np.arange(6), np.array([0, 1, 1, 4, 6]))[1:3], np.int64
    )
    assert (values.tolist(), lengths.tolist()) == ([1, 2, 3], [0, 3])


@no_deadline
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_star_edges_preserve_connected_components(edges):
    roots = connected_components(range(-9, 21), edges)
    star_edges = to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(collect_rows(star_edges)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_chain_forms_one_component_across_tasks():
    nodes = np.random.default_rng(0).permutation(60).tolist()
    edges_df = make_df("child BIGINT, parent BIGINT", list(zip(nodes, nodes[1:])))
    assert_same_rows(
        find_connected_components(edges_df, links_per_task=16),
        [(node, 0) for node in range(1, 60)],
    )
