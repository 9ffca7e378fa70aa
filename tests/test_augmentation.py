from itertools import combinations

from tests.compare import assert_matches_sql
from tests.samples import messages, table, write_tables
from topicmood.operators.augmentation import explode_subsets, with_key_words
from topicmood.plans import augmentation, augmentation_sql
from topicmood.scales import BINARY
from topicmood.sources.store import load


def make_phrase_rows(phrases):
    return [{"row_id": row_id, "key_phrases": text} for row_id, text in phrases]


def test_subsets_are_ordered_by_size_then_position_for_up_to_sixteen_words(spark):
    word_lists = [list("abcdefghijklmnop"[:n]) for n in (0, 1, 2, 5, 16)] + [["a", "a"]]
    phrases_df = table(
        spark,
        "message_phrases",
        make_phrase_rows(enumerate(map(", ".join, word_lists))),
    )
    subsets = (
        explode_subsets(with_key_words(phrases_df))
        .select("row_id", "subset_no", "words")
        .collect()
    )
    for row_id, words in enumerate(word_lists):
        expected = [
            list(c) for size in range(len(words)) for c in combinations(words, size + 1)
        ]
        actual = sorted(
            (row.subset_no, row.words) for row in subsets if row.row_id == row_id
        )
        assert actual == list(enumerate(expected, 1))


def test_job_writes_variants_quarantines_long_rows_and_is_idempotent(spark, tmp_path):
    polarities = ["positive", "neutral", None, "negative"]
    phrases = [(0, "big win,cup"), (1, "a"), (2, "w " * 17), (3, None), (9, "stray")]
    tables = {
        "polar_messages": [
            {"row_id": n, "polarity": polarity, "text": "Nice game!"}
            for n, polarity in enumerate(polarities)
        ],
        "message_phrases": make_phrase_rows(phrases),
    }
    input_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "out")
    augmentation.augment_messages(spark, input_dir, output_dir)
    variants = (
        augmentation.augment_messages(spark, input_dir, output_dir)
        .orderBy("variant_no")
        .collect()
    )
    suffixes = ["big", "win", "cup", "big win", "big cup", "win cup", "big win cup"]
    assert [row.variant for row in variants] == [
        f"nice game {suffix}" for suffix in suffixes
    ]
    assert [
        row.row_id for row in load(spark, f"{output_dir}/quarantine").collect()
    ] == [2]


def test_variant_counting_matches_training_on_variants_with_blank_texts_and_words(
    spark, tmp_path
):
    rows = messages({"a": 70, "b": 25}, BINARY)
    for i, row in enumerate(rows):
        row["polarity"] = ("negative", "positive")[row["label"]]
        row["text"] = row["text"] if i % 4 else "42"
    phrases = [
        None,
        "!!,7",
        "good, good,9",
        "rain/city superb",
        "w " * 17,
        "awful",
        "@fan game",
    ]
    row_phrases = [
        (row["row_id"], phrases[n % len(phrases)]) for n, row in enumerate(rows[5:])
    ]
    input_dir = write_tables(
        tmp_path,
        {"polar_messages": rows, "message_phrases": make_phrase_rows(row_phrases)},
    )
    gains_df = augmentation.augmentation_gain(spark, input_dir)
    assert (
        assert_matches_sql(
            gains_df, augmentation_sql.AUGMENTATION_ACCURACIES, input_dir
        )
        == 2
    )
