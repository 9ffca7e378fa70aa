"""Detect and redact personal data (PII) using patterns bootstrapped from the corpus.

E-mail and IP addresses, card and phone numbers, and the values assigned to keys and passwords are
recognized by their format and serve as *seeds*. Their surrounding words are context *patterns*.
Patterns and the identifiers they match form a bipartite graph, which is scored iteratively, as in
Snowball (Agichtein and Gravano, 2000):

- a pattern's confidence is the fraction of its distinct identifiers that are considered PII;
- an unlabeled identifier's confidence is derived from the trusted patterns that it matches.

Identifiers found in one iteration are evidence for new patterns in the next, until convergence.
Only mentions are shuffled. Codes of any length can be discovered, as can alphabetic tokens with a
contextual cue: capitalized names in mid-sentence, and handles after a label such as `user:`. A
discovered code is masked everywhere, but an alphabetic token only where a trusted pattern matches.

Null and empty texts have no spans, and long texts are scanned in full. Each input row produces one
output row with all its columns. Duplicate rows add no evidence, and a null `doc_id` is safe. Empty
input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.llm.mentions import (
    CANDIDATE,
    HARMLESS,
    SEED_KINDS,
    PREFILTER_PATTERN,
    extract_context_patterns,
    find_mentions,
    get_identity_key,
)
from topicmood.llm.sidecars import map_side_join
from topicmood.llm.tasks import TEXT_KEY, Columns, columns_of, with_text_key, map_texts
from topicmood.operators.grouped import extend_schema
from topicmood.operators.lookup import LookupTable
from topicmood.runtime import ScratchSpace, union_all

# The `kind` assigned to spans discovered through context patterns.
DISCOVERED_KIND = "identifier"

_MENTION_FIELDS = ("kind", "start", "end", "value", "patterns")
_MENTION_SCHEMA = (
    "text_id bigint, version int, kind string, start int, end int, "
    "value string, patterns array<string>"
)


@dataclass(frozen=True)
class PiiExtractor:
    """Extract PII spans by bootstrapping context patterns from seed matches.

    A pattern is trusted once it reaches `min_confidence`. `doubt` is a pseudocount of negative
    examples, so a rare pattern isn't trusted by chance. Confidence is multiplied by `decay` at each
    hop from the seeds, which limits semantic drift. `max_iterations` optionally stops the search
    before convergence.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    decay: float = 0.95
    max_iterations: int | None = None

    def annotate(self, documents: DataFrame) -> DataFrame:
        """Add or replace `spans` (`start`, `end`, `kind`, `confidence`), sorted by start and kind."""
        texts = with_text_key(documents.drop("spans"), "struct(*) AS document")
        with ScratchSpace(documents.sparkSession) as scratch:
            mentions = scratch.stash(
                map_texts(texts.drop("document"), _extract_mentions, _MENTION_SCHEMA)
            )
            seeds = mentions.filter(F.col("kind").isin(*SEED_KINDS))
            seed_spans = seeds.withColumn("confidence", F.lit(1.0))
            candidates = mentions.filter(F.col("kind") == CANDIDATE)
            discovered_spans = self._discover(mentions, scratch).join(
                candidates, spread_by=["text_id"]
            )
            spans = union_all(
                [
                    seed_spans,
                    discovered_spans.withColumn("kind", F.lit(DISCOVERED_KIND)),
                ]
            )
            spans = LookupTable(_collect_spans_per_text(spans), TEXT_KEY)
        spans_expr = (
            "coalesce(arrays_zip(start, end, kind, confidence), array()) AS spans"
        )
        return map_side_join(texts.drop("text"), spans, "left").selectExpr(
            "document.*", spans_expr
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each span in `text` with a tag such as `<EMAIL>`, merging overlapping spans."""
        rows = documents.selectExpr(
            "doc_id", "text", "struct(* EXCEPT (text)) AS others"
        )
        annotated = self.annotate(rows).drop("doc_id")
        masked = map_texts(
            annotated, _mask_spans, extend_schema(rows, ["text", "others"])
        )
        return masked.select("text", "others.*").select(
            *[f"`{c}`" for c in documents.columns]
        )

    def _discover(self, mentions: DataFrame, scratch: ScratchSpace) -> LookupTable:
        """Return the `value` and `confidence` of each candidate that matches a trusted pattern."""
        pattern_matches = mentions.select(
            "value", "kind", F.explode("patterns").alias("pattern")
        )
        edges = pattern_matches.groupBy("pattern", "value").agg(
            F.bool_or(F.col("kind").isin(*SEED_KINDS)).alias("is_seed"),
            F.bool_or(F.col("kind") == HARMLESS).alias("is_harmless"),
        )
        edges = scratch.stash(edges)
        unlabeled = edges.filter("NOT is_seed AND NOT is_harmless").select(
            "pattern", "value"
        )
        seed_evidence = edges.selectExpr(
            "pattern", "1 AS n_values", "double(is_seed) AS confidence"
        )
        smoothed_confidence = F.sum("confidence") / (F.sum("n_values") + self.doubt)
        noisy_or = 1 - F.product(1 - F.col("trust"))

        evidence, n_discovered = seed_evidence, 0
        for iteration in count(1):
            patterns = evidence.groupBy("pattern").agg(
                F.round(smoothed_confidence, 9).alias("trust")
            )
            trusted_patterns = LookupTable(
                patterns.filter(F.col("trust") >= self.min_confidence), ["pattern"]
            )
            matches_by_value = trusted_patterns.join(
                unlabeled, spread_by=["value"]
            ).groupBy("value")
            confidence = F.round(self.decay * noisy_or, 9).alias("confidence")
            discovered = LookupTable(matches_by_value.agg(confidence), ["value"])
            if discovered.n_rows == n_discovered or iteration == self.max_iterations:
                break
            evidence = union_all(
                [seed_evidence, discovered.join(unlabeled, spread_by=["pattern"])]
            )
            n_discovered = discovered.n_rows
        return discovered


def _collect_spans_per_text(spans: DataFrame) -> DataFrame:
    """Aggregate spans into one row per text, with an array column for each span field."""
    kind_order = F.array_position(
        F.lit([*SEED_KINDS, DISCOVERED_KIND]), F.col("kind")
    ).alias("order")
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", kind_order, "end", "kind", "confidence"))
    )
    fields = [f"spans.{name}" for name in ("start", "end", "kind", "confidence")]
    return (
        spans.groupBy(TEXT_KEY)
        .agg(sorted_spans.alias("spans"))
        .select(*TEXT_KEY, *fields)
    )


def _extract_mentions(batch: pa.RecordBatch) -> Columns:
    batch = batch.filter(pc.match_substring_regex(batch["text"], PREFILTER_PATTERN))
    row_indices, mentions = [], []
    for row_idx, text in enumerate(batch["text"].to_pylist()):
        for kind, start, end in find_mentions(text):
            row_indices.append(row_idx)
            patterns = extract_context_patterns(text, start, end)
            mentions.append(
                (
                    kind,
                    start,
                    end,
                    get_identity_key(kind, text[start:end], patterns),
                    patterns,
                )
            )
    keys = columns_of(batch.select(TEXT_KEY).take(pa.array(row_indices, pa.int64())))
    return keys | {
        name: [mention[i] for mention in mentions]
        for i, name in enumerate(_MENTION_FIELDS)
    }


def _mask_spans(batch: pa.RecordBatch) -> Columns:
    def mask_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    texts = batch["text"]
    has_spans = pc.greater(batch["spans"].value_lengths(), 0)
    rows_with_spans = batch.select(["text", "spans"]).filter(has_spans).to_pylist()
    replacements = pa.array([mask_text(**row) for row in rows_with_spans], texts.type)
    return {
        **columns_of(batch),
        "text": pc.replace_with_mask(texts, has_spans, replacements),
    }
