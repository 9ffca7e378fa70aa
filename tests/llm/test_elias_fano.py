import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from topicmood.llm.elias_fano import EliasFano, PackedIntegers
from topicmood.llm.ngram_trie import TrieLevel, Unigrams

# Runs of equal gaps produce both dense buckets and long runs of empty buckets.
GAP_RUNS = st.tuples(st.sampled_from([0, 1, 2, 70, 2**20, 2**38]), st.integers(1, 150))
SORTED_SEQUENCES = st.lists(GAP_RUNS, min_size=1, max_size=6).map(
    lambda runs: np.repeat(*zip(*runs)).cumsum()
)


@settings(deadline=None)
@given(st.lists(st.integers(-(2**60), 2**60) | st.integers(-3, 3)))
def test_packed_integers_round_trip(values):
    packed = PackedIntegers.of(np.array(values, np.int64))
    assert packed[np.arange(len(values))].tolist() == values


@settings(deadline=None)
@given(SORTED_SEQUENCES)
def test_elias_fano_decodes_single_values_and_adjacent_pairs(values):
    sequence = EliasFano.of(values)
    indices = np.arange(len(values))
    assert np.array_equal(sequence[indices], values)
    assert np.array_equal(sequence.with_next(indices[:-1]), [values[:-1], values[1:]])


@settings(deadline=None)
@given(SORTED_SEQUENCES)
def test_successor_matches_binary_search(values):
    targets = np.concatenate(
        [values, values + 1, np.maximum(values - 1, 0), [0, 2**55]]
    )
    indices, is_equal = EliasFano.of(values).successor(targets)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 7), st.integers(1, 12))).map(sorted))
def test_trie_level_finds_only_children_of_given_parent(nodes):
    parents, ids = np.array(nodes, np.int64).reshape(-1, 2).T
    queries = [
        (parent, word_id) for parent in range(-1, 8) for word_id in range(14, -1, -1)
    ]
    indices = TrieLevel.of(parents, 8, ids).find(*np.array(queries).T)
    assert indices.tolist() == [
        nodes.index(query) if query in nodes else -1 for query in queries
    ]


def test_frequent_and_rare_words_map_to_correct_frequency_bands():
    first_ids = np.array([0, 1, 2, 1000, 2**18 - 1, 2**18 + 1, 2**30])
    unigrams = Unigrams(first_ids, np.ones(len(first_ids)), 2**31, 2**31)
    ids = np.concatenate([first_ids, first_ids + 1, first_ids[1:] - 1])
    assert unigrams.bands(ids).tolist() == [
        sum(first_ids <= word_id) - 1 for word_id in ids
    ]
