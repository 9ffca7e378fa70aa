import random
import re
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_random_text, table
from topicmood.llm import collocations
from topicmood.llm import frequent_phrases as mining
from topicmood.llm.collocations import Collocations, split_score

SCHEMA = "doc_id long, text string, lang string"
RANKED_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "lang_words",
    "score",
)


def count_all_phrases(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return counts


def brute_force_collocations(rows, settings, limit):
    counts = count_all_phrases(rows, settings.max_words)
    frequent = {
        key: n
        for key, n in counts.items()
        if len(key[1]) > 1 and n >= settings.min_count
    }
    fragments = {
        (lang, words[start:end])
        for (lang, words), n in frequent.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * n >= settings.fragment_percent * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in frequent.keys() - fragments:
        n = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [10**6 * n * n // (left * right) for left, right in split_counts]
        weakest_split = split_counts[scores.index(min(scores))]
        scored.append(
            (lang, " ".join(words), n, *weakest_split, counts[lang, ()], min(scores))
        )
    ranks = Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= limit:
            yield lang, ranks[lang], *rest


def make_mixed_rows():
    rng = random.Random(0)
    phrases = ["New York", "new york city hall", "É é 😀", "ｚ z", "ha ha ha ha"]
    phrases += ["a\tb", "x.y,z\x0bw"]

    def make_text():
        words = [f"w{int(300 ** rng.random())}" for _ in range(60)] + rng.sample(
            phrases, 2
        )
        return " ".join(rng.sample(words + list(".,;:!?\n\r"), len(words) + 8))

    rows = [
        (n, make_text(), rng.choice(["en", "en", "de", "und", "", None]))
        for n in range(400)
    ]
    return rows + [rows[0]] * 11 + [(*row, "en") for row in EDGE_CASE_ROWS]


def assert_frequent_phrases_are_exact(spark, rows, min_count):
    counts = count_all_phrases(rows, 3).items()
    expected = [
        (lang, " ".join(w), len(w), n) for (lang, w), n in counts if n >= min_count
    ]
    assert_same_rows(
        mining.find_frequent_phrases(table(spark, rows, SCHEMA), min_count), expected
    )


@pytest.mark.parametrize("min_count", [1, 4, 10, 100])
def test_frequent_phrases_match_brute_force(spark, min_count):
    assert_frequent_phrases_are_exact(spark, make_mixed_rows(), min_count)


@pytest.mark.parametrize(
    "limits",
    [
        {"TASK_PHRASES": 2**11, "FAN_OUT_BITS": 1, "TASK_COUNTS": 1},
        {"SPARE_BITS": -6},
        {"MAX_FILTER_BYTES": 16},
    ],
    ids=["many steps", "colliding fingerprints", "full filter"],
)
def test_size_limits_do_not_affect_counts(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(mining, name, value)
    assert_frequent_phrases_are_exact(spark, make_mixed_rows(), 10)


def test_finds_phrases_at_min_support_regardless_of_distribution(spark):
    rows = [(n, f"p{n % 300} q. only{n}", "en") for n in range(300 * 10 - 1)]
    bigrams_df = mining.find_frequent_phrases(table(spark, rows, SCHEMA)).filter(
        "n_words = 2"
    )
    assert_same_rows(
        bigrams_df.select("phrase", "count"), [(f"p{n} q", 10) for n in range(299)]
    )


def test_candidate_generation_prunes_most_phrases_in_long_texts(spark):
    rows = [(n, make_random_text(n, 200_000, vocabulary=2000), "en") for n in range(2)]
    candidates = mining.count_candidates(table(spark, rows, SCHEMA), 10, 3).collect()
    counts = count_all_phrases(rows, 3)
    assert all(
        row["count"] == counts["en", tuple(row.phrase.split())] for row in candidates
    )
    assert 2000 < len(candidates) < len(counts) / 50


@pytest.mark.parametrize(
    ("settings", "limit"),
    [(Collocations(), 2000), (Collocations(5, 4, 80), 7)],
    ids=str,
)
def test_ranking_matches_brute_force(
    spark, monkeypatch, no_broadcasts, settings, limit
):
    monkeypatch.setattr(collocations, "HEAT_PHRASES", 40)
    ranked_df = settings.best(table(spark, make_mixed_rows(), SCHEMA), limit).select(
        *RANKED_COLUMNS
    )
    assert_same_rows(
        ranked_df, list(brute_force_collocations(make_mixed_rows(), settings, limit))
    )


def test_drops_fragments_at_50_percent_and_breaks_ties_by_first_split(spark):
    texts = ["a b c"] * 10 + ["a b"] * 10 + ["b c"] * 11
    scored_df = Collocations().score(
        table(spark, [(1, text, "en") for text in texts], SCHEMA)
    )
    expected = [("a b c", 20, 21, 238_095), ("b c", 31, 21, 677_419)]
    assert_same_rows(
        scored_df.select("phrase", "left_count", "right_count", "score"), expected
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**12 + 1, 7 * 10**12, 9 * 10**14),
        (10, 10, 10),
    ]
    scores_df = spark.createDataFrame(counts, "a long, l long, r long").select(
        split_score(*"alr")
    )
    assert_same_rows(
        scores_df, [(10**6 * n * n // (left * right),) for n, left, right in counts]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, "too few", "en")]]
)
def test_input_without_frequent_phrases_returns_no_rows(spark, rows):
    assert Collocations().best(table(spark, rows, SCHEMA), 5).count() == 0
