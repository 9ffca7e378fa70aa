import random
from collections import Counter
from math import log10, prod

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, make_random_text, table, words_of
from topicmood.llm import language_model, lexicon, ngram_trie, routes
from topicmood.llm.language_model import TrigramModel

END_TOKEN = " "


def make_sequential_text(seed):
    """Generate text with predictable word order, using runs of consecutively numbered words."""
    starts = random.Random(seed).choices(range(0, 200, 5), k=20)
    return " ".join(f"W{start + offset}" for start in starts for offset in range(5))


ROWS = [
    *((n, make_sequential_text(n)) for n in range(60)),
    (61, make_random_text(1, 30_000)),
    (65, "new É é"),
    *EDGE_CASE_ROWS,
]


def is_training(doc_id):
    return doc_id is not None and doc_id % 5 != 0


def reference_tokenize(text):
    return [*(word.encode().lower().decode() for word in words_of(text)), END_TOKEN]


def trigrams(text):
    return list(
        zip(
            [None, END_TOKEN, *reference_tokenize(text)],
            [END_TOKEN, *reference_tokenize(text)],
            reference_tokenize(text),
        )
    )


class ReferenceTrigramModel:
    """Dictionary-based reference implementation with the same smoothing as `TrigramModel`."""

    def __init__(self, texts):
        self.three = Counter(trigram for text in texts for trigram in trigrams(text))
        self.two = Counter(trigram[1:] for trigram in self.three.elements())
        self.one = Counter(trigram[2] for trigram in self.three.elements())
        self.total = self.one.total()

    def base(self, word):
        return (self.one[word] + 0.5) / (self.total + 0.5 * (len(self.one) + 1))

    def factors(self, prev2, prev1, word):
        """Return the factors of the word's probability, which the tries quantize separately."""

        def smoothing_mass(expected_count):
            return (
                ngram_trie.MASS_FLOOR
                + ngram_trie.MASS_SCALE * expected_count**ngram_trie.MASS_POWER
            )

        mass = smoothing_mass(self.one[prev1])
        bigram_prob = (self.two[prev1, word] + mass * self.base(word)) / (
            self.one[prev1] + mass
        )
        if prev2 is None:
            return [bigram_prob]
        mass = smoothing_mass(self.one[prev2] * self.one[prev1] / self.total)
        backoff = mass / (self.two[prev2, prev1] + mass)
        return [backoff, bigram_prob + self.three[prev2, prev1, word] / mass]


@pytest.fixture(scope="module")
def fitted(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lexicon, "BLOCK_BYTES", 4000)
        model, scores_df = TrigramModel.fit_and_score(
            table(spark, ROWS), F.col("doc_id") % 5 != 0
        )
    return model, scores_df.collect()


@pytest.fixture(scope="module")
def plain():
    return ReferenceTrigramModel(text for doc_id, text in ROWS if is_training(doc_id))


def test_counts_and_base_scores_are_exact(fitted, plain):
    model, scores = fitted
    assert model.lexicon.unigrams.n_tokens == plain.total
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    for row in scores:
        tokens = reference_tokenize(dict(ROWS)[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(word in plain.one for word in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(log10(plain.base(word)) for word in tokens)
        )
        assert row.is_training == is_training(row.doc_id)


def test_scores_match_reference_model(fitted, plain):
    for row in fitted[1]:
        factors = [
            f
            for trigram in trigrams(dict(ROWS)[row.doc_id])
            for f in plain.factors(*trigram)
        ]
        quantized_score = sum(
            round(log10(factor) * ngram_trie.QUANTIZATION_STEPS) for factor in factors
        )
        assert row.score == quantized_score / ngram_trie.QUANTIZATION_STEPS


@pytest.mark.parametrize(
    "context", [("w0", "w1"), ("w4", "w10"), (END_TOKEN, "a"), ("new", "new")]
)
def test_smoothed_probabilities_sum_to_one(plain, context):
    total = sum(prod(plain.factors(*context, word)) for word in [*plain.one, "new"])
    assert total == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_text(fitted):
    held_out = [row for row in fitted[1] if row.doc_id in range(0, 60, 5)]
    assert all(row.score > row.base_score + 0.5 * row.n_tokens for row in held_out)


def test_tries_use_under_five_bytes_per_ngram(fitted, plain):
    assert fitted[0].n_bytes < 5 * (len(plain.two) + len(plain.three))


def test_fitted_model_scores_new_data_consistently(spark, fitted, monkeypatch):
    model, scores = fitted
    monkeypatch.setattr(lexicon, "SHARD_WORDS", 20)
    reversed_text = " ".join(reversed(make_sequential_text(5).split()))
    new_scores = (
        model.score(table(spark, [(5, make_sequential_text(5)), (6, reversed_text)]))
        .orderBy("doc_id")
        .collect()
    )
    assert new_scores[0].score == next(row.score for row in scores if row.doc_id == 5)
    assert new_scores[1].perplexity > 10 * new_scores[0].perplexity


def test_multi_hop_routing_between_blocks_and_shards_preserves_scores(
    spark, fitted, monkeypatch
):
    monkeypatch.setattr(routes, "FAN_OUT", 4)
    monkeypatch.setattr(lexicon, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(lexicon, "SHARD_WORDS", 1000)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 2000)
    model, scores_df = TrigramModel.fit_and_score(
        table(spark, ROWS), F.col("doc_id") % 5 != 0
    )
    assert model.n_shards > 4 * 4 and model.lexicon.n_shards > 4
    assert Counter(scores_df.collect()) == Counter(fitted[1])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_scores_are_zero_without_training_data(spark, rows):
    scores = TrigramModel.fit_and_score(table(spark, rows), F.lit(False))[1].collect()
    assert [(row.n_known, row.base_score, row.score) for row in scores] == [
        (0, 0, 0)
    ] * len(rows)
