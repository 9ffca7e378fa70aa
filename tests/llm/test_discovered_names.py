"""Tests for discovering alphabetic identifiers. All names, handles and addresses are synthetic."""

import random
from string import ascii_lowercase

import pyarrow.compute as pc
import pytest

from topicmood.llm.mentions import (
    CANDIDATE,
    PREFILTER_PATTERN,
    extract_context_patterns,
    find_mentions,
)
from topicmood.llm.personal_data import DISCOVERED_KIND, PiiExtractor
from topicmood.llm.queries import read_table


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please ask Ilva Torrenby today. Then go.", ["Ilva Torrenby"]),
        ("merci à Édrane Vol-Quérin, Osk", ["Édrane Vol-Quérin", "Osk"]),
        ("user: quillfox. login=tarn.owl", ["quillfox", "tarn.owl"]),
        ("owner: Ilva Torrenby", ["Ilva Torrenby"]),
        ("ask Ilva9 or Ilva.t@example.org", ["Ilva9"]),
        ("Nothing here. Not even LOUD words.", []),
    ],
)
def test_alphabetic_candidates_are_detected_by_capitalization_or_label(text, expected):
    candidates = [
        text[start:end] for kind, start, end in find_mentions(text) if kind == CANDIDATE
    ]
    assert candidates == expected
    assert pc.match_substring_regex(text, PREFILTER_PATTERN).as_py() == bool(expected)


def test_single_token_context_applies_to_codes_but_not_names():
    assert extract_context_patterns("over the X9", 9, 11) == ["the <>", "over the <>"]
    assert extract_context_patterns("over the Osk", 9, 12) == ["over the <>"]


def test_discovers_injected_identifiers_but_not_place_names(spark, data_dir):
    rng = random.Random(0)

    def make_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=7))

    def make_mention(variant: int) -> tuple[str, str, bool]:
        name = f"{make_word()} {make_word()}".title()
        email = f"{make_word()}@example.org"
        return {
            0: ("Kindly notify {} soon.", name, True),
            1: ("Kindly notify {} soon.", f"{make_word()}7", True),
            2: ("Posted by member: {} today.", make_word(), True),
            3: ("We sailed past {} at dawn.", name, False),
        }.get(
            variant,
            (
                ("Kindly notify {} soon.", "By member: {} today.")[variant % 2],
                email,
                False,
            ),
        )

    rows, expected = [], set()
    documents = (
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    for i, (doc_id, text) in enumerate(sorted(documents)):
        template, value, should_discover = make_mention(i % 20)
        rows.append((doc_id, f"{text}\n{template.format(value)}"))
        expected |= {(doc_id, value)} if should_discover else set()
    rows += [(-1, "Kindly notify May soon."), (-2, "It rained in May and never since.")]
    expected.add((-1, "May"))

    annotated_df = PiiExtractor().annotate(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    actual = {
        (row.doc_id, row.text[span.start : span.end])
        for row in annotated_df.collect()
        for span in row.spans
        if span.kind == DISCOVERED_KIND
    }
    assert actual == expected
