import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_ROWS, make_sentences, table
from topicmood.llm import bpe
from topicmood.llm.queries import TOKENIZER_FILE, read_vocabulary

FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "</w>",
    "é",
    *" İΣß\x85\x1c\xa0!²",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text(max_size=6) | st.sampled_from(FRAGMENTS), max_size=12).map("".join)
)
def test_encoding_matches_tokenizers_library_for_arbitrary_text(encoder, library, text):
    assert (
        unpack_token_ids(b"".join(encoder.encode(text.encode())))
        == library.encode(text).ids
    )


def test_encoding_matches_tokenizers_library_for_latin_characters(encoder, library):
    text = " ".join(f"{c} a{c}b {c}{c}! '{c}" for c in map(chr, range(0x400)))
    assert (
        unpack_token_ids(b"".join(encoder.encode(text.encode())))
        == library.encode(text).ids
    )


@pytest.mark.parametrize("letters", ["a", "ha", "etaoinshr", "é漢"])
def test_transducer_streams_long_word_with_bounded_window(vocabulary, library, letters):
    word = "".join(random.Random(0).choices(letters, k=8000))
    transducer = bpe.Transducer(vocabulary)
    data = word.encode()
    ids = []
    for start in range(0, len(data), 700):
        ids += transducer.feed(data[start : start + 700])
        assert len(transducer.window) <= 3 * vocabulary.lookahead
    assert ids and ids + transducer.finish() == library.encode(word).ids


@settings(max_examples=300, deadline=None)
@given(
    st.text("aehnrst", min_size=30, max_size=120)
    | st.text("ah", min_size=30, max_size=120)
)
def test_encoding_matches_tokenizers_library_for_medium_length_words(
    encoder, library, word
):
    assert (
        unpack_token_ids(b"".join(encoder.encode(word.encode())))
        == library.encode(word).ids
    )


def test_lookahead_accounts_for_chains_of_competing_merges():
    # A trailing "e" merges with "d", leaving "c" free to merge with "b", which blocks ("a", "b").
    merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert (bpe.compute_lookahead(merges), bpe.compute_lookahead(merges[::-1])) == (
        5,
        2,
    )
    with pytest.raises(ValueError, match="before it makes it"):
        bpe.compute_lookahead([("ab", "c"), ("a", "b")])


def test_decoder_buffers_incomplete_utf8_sequences(vocabulary, library):
    decoder = bpe.Decoder(vocabulary, readable=True)
    ids = library.encode("Ein 鑫 Café").ids
    chunks = [decoder.feed(np.array([token_id])) for token_id in [*ids, 10**6]]
    assert "".join(chunks) + decoder.finish() == "ein 鑫 café"
    assert (
        decoder.feed(np.array(library.encode("鑫").ids[:1])) == ""
        and decoder.finish() == "�"
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_round_trip_encodes_and_decodes_each_row(spark, vocabulary, library):
    rows = [
        (1, make_sentences(0, 4000)),
        (2, "It's 12<|endoftext|>ok"),
        *EDGE_CASE_ROWS,
    ]
    actual = bpe.round_trip(table(spark, rows), vocabulary, readable=False).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        ids = library.encode(dict(rows)[row.doc_id] or "").ids
        assert (unpack_token_ids(row.token_ids), row.n_tokens) == (ids, len(ids))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_round_trip_is_lossless_for_normalized_text(spark, vocabulary):
    rows = [(1, "ünïcödé 漢字 😀 , plain words ."), (2, "")]
    decoded_df = bpe.decode(bpe.encode(table(spark, rows), vocabulary), vocabulary)
    assert decoded_df.select("doc_id", "decoded").collect() == rows
    assert bpe.round_trip(table(spark, []), vocabulary).collect() == []
