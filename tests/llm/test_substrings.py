import random
from collections import Counter

import pytest

from tests.compare import get_shuffle_metrics
from tests.llm.texts import EDGE_CASE_ROWS, make_random_text, table, words_of
from topicmood.llm import substrings
from topicmood.llm.substrings import remove_repeated_passages


def brute_force_substring_dedup(rows, min_words):
    words_by_doc = [words_of(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(min_words)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def assert_matches_brute_force(actual, rows, min_words):
    results = Counter(
        (row.doc_id, row.n_words, row.n_removed, row.text) for row in actual
    )
    assert results == Counter(brute_force_substring_dedup(rows, min_words))


def test_removes_repeated_passages_and_handles_edge_case_rows(spark, set_conf):
    passage = make_random_text(0, 60)
    rows = [
        *(
            (n, f"{make_random_text(n, 40)} {passage}\n{make_random_text(n + 50, 40)}")
            for n in range(1, 5)
        ),
        (
            10,
            f"{make_random_text(10, 35)} {make_random_text(11, 5)} {make_random_text(10, 35)}",
        ),
        (
            11,
            f"{make_random_text(12, 34)} {make_random_text(13, 5)} {make_random_text(12, 34)}",
        ),
        (12, "echo " * 35),
        (13, "again " * 36),
        (14, make_random_text(14, 100)),
        (14, make_random_text(14, 100)),
        (14, make_random_text(15, 100)),
        (None, passage.replace(" ", "\t\n")),
        (15, passage.upper()),
        (16, f"{make_random_text(16, 40_000)} {passage}"),
        *EDGE_CASE_ROWS,
    ]
    deduplicated_df = remove_repeated_passages(table(spark, rows))
    set_conf("spark.sql.adaptive.enabled", "false")
    actual = deduplicated_df.collect()
    assert_matches_brute_force(actual, rows, 35)
    assert not list(get_shuffle_metrics(deduplicated_df))
    repeats = {row.doc_id: [tuple(span) for span in row.repeats] for row in actual}
    assert (repeats[1], repeats[10], repeats[11]) == (
        [(40, 100)],
        [(0, 35), (40, 75)],
        [],
    )


@pytest.mark.parametrize("crowded_seeds", [3, 10**6])
def test_matches_brute_force_on_two_word_vocabulary(spark, monkeypatch, crowded_seeds):
    monkeypatch.setattr(substrings, "CROWDED_SEEDS", crowded_seeds)
    rows = [
        (n, make_random_text(n, random.Random(n).randrange(120), vocabulary=2))
        for n in range(80)
    ]
    actual = remove_repeated_passages(
        table(spark, rows), min_words=16, anchor_words=5
    ).collect()
    assert (
        0.2
        < sum(row.n_removed for row in actual) / sum(row.n_words for row in actual)
        < 0.8
    )
    assert_matches_brute_force(actual, rows, 16)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
