import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import words_of
from topicmood.llm import packets
from topicmood.llm.elias_fano import EliasFano, PackedIntegers
from topicmood.llm.links import label_components
from topicmood.llm.words import PhraseHasher, TokenizedTexts, slice_batches

no_deadline = settings(deadline=None)
text_lists = st.lists(st.none() | st.text("ab\x00é😀 \t\n\x0b\x0c\r\x1c ", max_size=40))


@no_deadline
@given(text_lists)
def test_tokenizes_on_ascii_whitespace(texts):
    words = TokenizedTexts.of(pa.array(["x y", *texts], pa.string())[1:])
    strings = words.strings.to_pylist()
    assert strings == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    fingerprints = words.fingerprints().tolist()
    assert (
        len(set(zip(strings, fingerprints)))
        == len(set(strings))
        == len(set(fingerprints))
    )


def test_phrase_fingerprint_is_position_independent():
    hasher = PhraseHasher(TokenizedTexts.of(pa.array(["a b c a b b a"])).fingerprints())
    ab, bc, _, ab_again, _, ba = hasher.at(np.arange(6), 2)
    assert ab == ab_again and len({ab, bc, ba}) == 3


def test_slice_batches_does_not_split_texts():
    batch = pa.record_batch({"text": ["x" * 3000, None, "y", "z" * 900, ""]})
    slices = list(slice_batches([batch, batch[:0]], 1000))
    assert len(slices) > 1 and pa.concat_batches(slices) == batch


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(0, 2**63 - 1))))
def test_scatter_groups_values_by_shard_and_preserves_order(pairs):
    shards, values = np.array(pairs, np.int64).reshape(-1, 2).T
    rows = packets.scatter(shards, values=values)
    shard_ids = np.repeat(rows["shard"], np.diff(packets.packet_bounds(rows["values"])))
    actual = list(
        zip(shard_ids.tolist(), packets.decode_varints(rows["values"]).tolist())
    )
    assert actual == sorted(pairs, key=lambda pair: pair[0])


def test_aggregates_counts_when_composite_key_overflows_int64(monkeypatch):
    monkeypatch.setattr(packets, "FOLD_ROWS", 2)
    columns = {"a": [2**40, 1, 2**40], "b": [2**40, 5, 2**40], "counts": [1, 2, 3]}
    batch = pa.record_batch(
        {name: packets.encode_varints(np.array(v)) for name, v in columns.items()}
    )
    aggregated = packets.aggregate_packed_counts([batch] * 3, ["a", "b"])
    assert [column.tolist() for column in aggregated] == [
        [1, 2**40],
        [5, 2**40],
        [6, 12],
    ]


@no_deadline
@given(st.lists(st.integers(-(2**40), 2**40)))
def test_packed_integers_round_trip(values):
    assert (
        PackedIntegers.of(np.array(values, int))[np.arange(len(values))].tolist()
        == values
    )


@no_deadline
@given(st.lists(st.integers(0, 200) | st.integers(0, 2**50), min_size=1, max_size=300))
def test_elias_fano_matches_sorted_array(unsorted):
    values = np.sort(unsorted)
    sequence = EliasFano.of(values)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, [0, 2**55]])
    indices, is_equal = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_permuted_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(999) + 1
    assert label_components(1001, chain[:-1], chain[1:]).tolist() == [
        0,
        *[1] * 999,
        1000,
    ]
