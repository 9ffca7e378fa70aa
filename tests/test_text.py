import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from topicmood.functions.text import (
    clean,
    clean_categories,
    clean_concepts,
    pieces,
    remove_stop_words,
)

FRAGMENTS = ["Zb", "://", " c", *"@a9_:/ \t\n\v\xa0é😀#"]


def assert_expression_results(spark, expression, expected):
    df = spark.createDataFrame([(value,) for value in expected], "value string")
    assert dict(df.select("value", expression(F.col("value"))).collect()) == expected


def test_clean_removes_mentions_links_and_non_letters(spark):
    examples = {
        "@Sam It's GREAT!!": "it s great",
        "@fan_99x hi": "x hi",
        "see http://x.example/aB9 #Win": "see win",
        "go:http://x.example,next": "go",
        "www.a.example 2day": "www a example day",
        "9://kept a9://dropped": "kept",
        "@a1b://dropped a1b2c": "a b c",
        "café": "caf",
        "123 :)": "",
        None: "",
    }
    assert_expression_results(spark, clean, examples)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=40, max_size=80
    )
)
def test_clean_matches_reference_regex_and_is_idempotent(spark, texts):
    reference_regex = re.compile(r"@[A-Za-z]+|[^A-Za-z \t]|\w+://\S+", re.ASCII)
    expected = {
        text: " ".join(reference_regex.sub(" ", text).lower().split()) for text in texts
    }
    assert_expression_results(spark, clean, expected)
    assert_expression_results(spark, lambda text: clean(clean(text)), expected)


def test_clean_does_not_truncate_long_text(spark):
    long_word = "x" * 200_000
    many_words = "ab " * 200_000
    assert_expression_results(
        spark,
        clean,
        {f"{long_word}{' !' * 200_000}{many_words}Z": f"{long_word} {many_words}z"},
    )


def test_clean_takes_linear_time_on_long_alphanumeric_text(spark):
    cleaned_df = spark.range(1).select(
        clean(F.repeat(F.concat(F.lit("a"), "id"), 200_000))
    )
    start_time = time.monotonic()
    assert cleaned_df.first()[0] == " ".join("a" * 200_000)
    assert time.monotonic() - start_time < 20


def test_categories_and_concepts_use_different_separators(spark):
    paths = {
        "/a/b;/c, d": "a b c d",
        "news;Weather": "newsweather",
        "/İzmir": "i zmir",
        None: "",
    }
    assert_expression_results(spark, clean_categories, paths)
    assert_expression_results(
        spark,
        clean_concepts,
        {"Road Running;Boston 2014": "road running boston", None: ""},
    )


def test_tokenization_matches_mllib_tokenizer(spark):
    df = spark.createDataFrame(
        [(s,) for s in ("", " ", "a ", " a", "a b a")], "value string"
    )
    expected = dict(
        Tokenizer(inputCol="value", outputCol="pieces").transform(df).collect()
    )
    assert expected[""] == [""] and expected[" a"] == ["", "a"]
    assert_expression_results(spark, pieces, expected)


def test_stop_word_removal_preserves_order_and_duplicates(spark):
    expected = {" b the a b": ["", "b", "a", "b"]}
    assert_expression_results(
        spark, lambda s: remove_stop_words(pieces(s), ["the"]), expected
    )
    assert_expression_results(
        spark, lambda s: remove_stop_words(pieces(s), []), {"the a": ["the", "a"]}
    )
