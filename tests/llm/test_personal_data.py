"""Tests for PII detection and redaction.

All names, addresses, numbers and credentials are synthetic.
"""

import math
import re
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_sentences, table
from topicmood.llm.mentions import (
    CANDIDATE,
    PII_KINDS,
    SEED_KINDS,
    extract_context_patterns,
    find_mentions,
)
from topicmood.llm.personal_data import PiiExtractor

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+- ()19é😀",
    "x@y.z",
    "10.0.",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+1 555",
]

ROWS = [
    *((n, f"Please contact user{n}@example.com today") for n in range(60)),
    # These IDs share a context pattern with the seed emails and then bootstrap a second pattern.
    *(
        (100 + n, f"Please contact XK{n:04} soon. Staff badge XK{n:04} expired")
        for n in range(15)
    ),
    (200, "Her badge ZZ9981 is new"),
    *((300 + n, f"Install release build{n}x first") for n in range(15)),
    (400, "Please contact 4111111111111112 or please contact 2024-03-04"),
    (
        401,
        "😀 +4111 1111 1111 1111 and +1 (555) 010-0199 from 192.0.2.1, not 192.0.2.256",
    ),
    (402, "mail 192.0.2.7@example.org now"),
    (403, make_sentences(0, 3000) + " last@example.com"),
    (404, "one id, a@example.com"),
    (404, "one id, a@example.com"),
    (404, "the same id and another text"),
    (None, "no id, b@example.com"),
    *EDGE_CASE_ROWS,
]


def reference_pii_search(text):
    for kind, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield (kind, *match.span())


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_structured_pii_matches_reference_regex_search(text):
    assert [span for span in find_mentions(text) if span[0] in PII_KINDS] == [
        *reference_pii_search(text)
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "a.", "a@", "1.", "+1 (", "a-", "key=", "aB "]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    list(find_mentions("@ 1.1.1." + unit * 100_000))
    assert time.process_time() - start_time < 3


def test_patterns_discover_identifiers_over_two_iterations(spark):
    annotated = PiiExtractor().annotate(table(spark, ROWS)).collect()
    assert Counter((row.doc_id, row.text) for row in annotated) == Counter(ROWS)
    discovered = set()
    for row in annotated:
        regex_spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in PII_KINDS
        ]
        assert regex_spans == sorted(
            reference_pii_search(row.text or ""), key=lambda span: span[1]
        )
        discovered |= {
            row.text[s.start : s.end] for s in row.spans if s.kind not in PII_KINDS
        }
    assert discovered == {"ZZ9981", *(f"XK{n:04}" for n in range(15))}


def reference_confidence_scores(texts, settings):
    """Compute the confidence of each discovered value using an in-memory pattern-value graph."""
    values_by_pattern = defaultdict(dict)
    for text in texts:
        for kind, start, end in find_mentions(text):
            for pattern in extract_context_patterns(text, start, end):
                values_by_pattern[pattern][text[start:end]] = kind
    confidences = {}
    while True:
        scores_by_value = defaultdict(list)
        for value_kinds in values_by_pattern.values():
            evidence = sum(
                kind in SEED_KINDS or confidences.get(v, 0)
                for v, kind in value_kinds.items()
            )
            pattern_score = evidence / (len(value_kinds) + settings.doubt)
            for value, kind in value_kinds.items():
                if kind == CANDIDATE and pattern_score >= settings.min_confidence:
                    scores_by_value[value].append(pattern_score)
        error_probs = {
            value: math.prod(1 - score for score in scores)
            for value, scores in scores_by_value.items()
        }
        previous, confidences = confidences, {
            v: settings.decay * (1 - prob) for v, prob in error_probs.items()
        }
        if len(confidences) == len(previous):
            return confidences


def test_bootstrapping_follows_long_chain_and_matches_reference_confidences(spark):
    cues = ["mail", "ping", "badge", "desk", "login", "alias"]
    texts = [f"mail user{n}@example.com" for n in range(200)] + [
        "alias q7",
        "alias janeDoe",
    ]
    for step, (cue, next_cue) in enumerate(zip(cues, cues[1:])):
        texts += [
            f"{c} v{step}_{n}" for n in range(60 - 10 * step) for c in (cue, next_cue)
        ]
    extractor = PiiExtractor(min_confidence=0.02)
    annotated = extractor.annotate(table(spark, [*enumerate(texts)])).collect()
    spans = [
        (row.text, span)
        for row in annotated
        for span in row.spans
        if span.kind not in PII_KINDS
    ]
    confidences = {text[span.start : span.end]: span.confidence for text, span in spans}
    assert {"q7", "janeDoe"} < confidences.keys()
    assert confidences == pytest.approx(
        reference_confidence_scores(texts, extractor), abs=1e-7
    )


def test_context_patterns_use_whole_tokens_regardless_of_distance():
    text = "a" * 200 + " Call" + " " * 500 + "x1" + "\n" * 500 + "now!"
    patterns = extract_context_patterns(text, text.index("x1"), text.index("x1") + 2)
    assert patterns == ["call <>", "a" * 200 + " call <>", "call <> now", "<> now !"]


def test_redacts_assigned_secrets_but_not_prose_about_keys(spark):
    expected_by_text = {
        'api_key = "abcdefghijkl" ok': 'api_key = "<SECRET>" ok',
        "TOKEN=0123456789abcdef!!": "TOKEN=<SECRET>!!",
        '{"password": "made-up-word"}': '{"password": "<SECRET>"}',
        "The key: understanding. Total = something": "The key: understanding. Total = something",
    }
    redacted_df = PiiExtractor().redact(table(spark, [*enumerate(expected_by_text)]))
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *expected_by_text.values()
    ]


def test_redaction_changes_only_detected_spans(spark):
    redacted = PiiExtractor(max_iterations=1).redact(table(spark, ROWS)).collect()
    texts = {row.doc_id: row.text for row in redacted}
    assert len(redacted) == len(ROWS) and {row[2:] for row in redacted} == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }
    assert (
        texts[100]
        == "Please contact <IDENTIFIER> soon. Staff badge <IDENTIFIER> expired"
    )
    assert texts[401] == "😀 +<CARD> and <PHONE> from <IP>, not 192.0.2.256"
    assert texts[402] == "mail <EMAIL> now" and texts[403].endswith(". <EMAIL>")
    assert all(texts[n] == dict(ROWS)[n] for n in (200, 300, 400, 9001, 9002, 9005))


def test_empty_input_returns_no_rows(spark):
    assert PiiExtractor().redact(table(spark, [])).collect() == []
