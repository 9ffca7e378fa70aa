"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

Later input can change earlier tokens only through a chain of merges of increasing rank, each of
which competes for the left operand of the previous one. The longest such chain in a merge list
determines the *lookahead*: a token that ends at least that many bytes before the end of the input
read so far is final (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
therefore buffers a window of twice the lookahead, regardless of word length, and emits tokens as
they become stable.

Supports `tokenizers` files for byte-level BPE with an end-of-word suffix, where whitespace is
dropped. That library is used only to normalize and pre-tokenize words with non-Latin characters,
because its Unicode tables define those steps. All merging and decoding is implemented here.

Token ids are stored in `token_ids`, a binary column of little-endian unsigned 32-bit integers,
which is the format training jobs read. Rows are processed without a shuffle and keep their other
columns, so duplicate rows and null ids pass through, and empty input produces no rows. A null text
is treated as empty and has no tokens. Existing columns named like an output column are replaced.
"""

from __future__ import annotations

import codecs
import json
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from topicmood.llm.tasks import (
    Batches,
    Columns,
    broadcast_model,
    columns_of,
    map_batches,
)
from topicmood.llm.words import slice_batches
from topicmood.operators.grouped import extend_schema

ID_BYTES = 4
# Approximate chunk size, in bytes for the encoder and in token ids for the decoder.
CHUNK_SIZE = 2**16
# Each task caches the ids of up to this many words, each at most `CACHE_MAX_WORD_BYTES` long.
CACHE_MAX_WORDS = 2**19
CACHE_MAX_WORD_BYTES = 48

_NO_MERGE = 2**32
# Up to this many symbols, a linear scan for the lowest rank is faster than maintaining a heap.
_LINEAR_SCAN_MAX_SYMBOLS = 48
# Unicode normalization leaves text below this code point unchanged.
_END_OF_LATIN = "\u0250"
_SPACE = regex.compile(rb"[\x20\x09-\x0D]")
_ENCODED_COLUMNS = {"token_ids": "binary", "n_tokens": "bigint"}
_DECODED_COLUMNS = {"decoded": "string"}


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merges from a tokenizer file. Its size is independent of the corpus."""

    names: list[str]
    # The (left, right, merged) token ids of each merge, ordered by rank.
    merges: list[tuple[int, int, int]]
    word_end: str
    special: dict[str, int]
    # The tokenizer JSON without tokens and merges, used for normalization and pre-tokenization.
    text_rules: str
    lookahead: int

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a `tokenizers` JSON file. Unsupported tokenizer types raise `ValueError`."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        token_to_id = {**model["vocab"], **special_tokens}
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        preprocessing_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        return cls(
            names=sorted(token_to_id, key=token_to_id.get),
            merges=[
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            word_end=model["end_of_word_suffix"],
            special=special_tokens,
            text_rules=json.dumps(preprocessing_spec),
            lookahead=compute_lookahead(pairs),
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's `text` with its `token_ids` and token count `n_tokens`."""
    return _apply_tokenizer(
        documents, vocabulary, "text", _ENCODED_COLUMNS, readable=False
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, readable: bool = True
) -> DataFrame:
    """Replace each row's `token_ids` with the `decoded` text. Null is treated as an empty sequence.

    If `readable` is true, tokens decode to their original bytes, with a space for each end-of-word
    suffix. Otherwise the token strings are joined with spaces, matching how `tokenizers` behaves
    when no decoder is configured.
    """
    return _apply_tokenizer(
        encoded_df, vocabulary, "token_ids", _DECODED_COLUMNS, readable
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, readable: bool = True
) -> DataFrame:
    """Run `encode` and `decode` in a single pass, returning the output columns of both."""
    return _apply_tokenizer(
        documents, vocabulary, "text", _ENCODED_COLUMNS | _DECODED_COLUMNS, readable
    )


def compute_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Return the number of trailing symbols whose tokens may still change as more input arrives.

    If a merge's right operand is unstable, so is its left operand, along with every longer token
    that starts at the same position. `max_distance` tracks how far back that instability can have
    propagated by the time it reaches each token.
    """
    max_distance: dict[str, int] = {}
    seen_operands: set[str] = set()
    for left, right in merges:
        if left + right in seen_operands:
            raise ValueError(f"the merge list uses {left + right!r} before it makes it")
        seen_operands.update((left, right))
        right_distance = max(
            max_distance.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        max_distance[left] = max(max_distance.get(left, 0), right_distance + len(left))
    # The last symbol is always unstable because it may turn out to end the word.
    return max(max_distance.values(), default=0) + 1


class Transducer:
    """Converts bytes to token ids one word at a time, using a fixed-size window."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.names)
        }
        self._inner = [token_to_id[char] for char in get_byte_alphabet()]
        self._final = [
            token_to_id[char + vocabulary.word_end] for char in get_byte_alphabet()
        ]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(vocabulary.merges)}
        self._merged = [merge[2] for merge in vocabulary.merges]
        self._lengths = [len(token) for token in vocabulary.names]
        self._lookahead = vocabulary.lookahead
        self._capacity = 2 * vocabulary.lookahead + max(self._lengths)
        self.window = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the current word and return the tokens that are now final."""
        stable_tokens: list[int] = []
        offset = 0
        while len(data) - offset > (available := self._capacity - len(self.window)):
            self.window += data[offset : offset + available]
            offset += available
            for token in self._merge([self._inner[byte] for byte in self.window]):
                if len(self.window) - self._lengths[token] < self._lookahead:
                    break
                stable_tokens.append(token)
                self.window = self.window[self._lengths[token] :]
        self.window += data[offset:]
        return stable_tokens

    def finish(self) -> list[int]:
        """End the current word and return its remaining tokens."""
        window, self.window = self.window, b""
        tokens = [self._inner[byte] for byte in window]
        tokens[-1] = self._final[window[-1]]
        return self._merge(tokens)

    def _merge(self, tokens: list[int]) -> list[int]:
        """Repeatedly apply the lowest-ranked merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        ranks = [*map(get_rank, pairwise(tokens), repeat(_NO_MERGE))]
        if len(tokens) > _LINEAR_SCAN_MAX_SYMBOLS:
            return self._merge_by_heap(tokens, ranks)
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            tokens[pos] = merged = self._merged[min_rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged, tokens[pos + 1]), _NO_MERGE)
        return tokens

    def _merge_by_heap(self, symbols: list[int], ranks: list[int]) -> list[int]:
        """Run `_merge` over a linked list. Each heap entry packs a rank and position into an int."""
        get_rank, size = self._ranks.get, len(symbols)
        heap = [
            rank * size + pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        ]
        heapify(heap)
        # The extra last slot is a sentinel that is adjacent to both ends and never merges.
        tokens, ranks = [*symbols, None], [*ranks, _NO_MERGE, _NO_MERGE]
        prev_pos = [*range(-1, size)]
        next_pos = [*range(1, size + 2)]
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if ranks[pos] != rank:
                continue
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[pos] = next_pos[removed]
            prev_pos[right], tokens[removed], ranks[removed] = pos, None, _NO_MERGE
            tokens[pos] = merged = self._merged[rank]
            ranks[left] = get_rank((tokens[left], merged), _NO_MERGE)
            ranks[pos] = get_rank((merged, tokens[right]), _NO_MERGE)
            for changed in (left, pos):
                if ranks[changed] != _NO_MERGE:
                    heappush(heap, ranks[changed] * size + changed)
        return [token for token in tokens if token is not None]


class Encoder(dict[bytes, bytes]):
    """Encodes texts. The dict itself is a bounded cache from words to their packed token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._transducer = Transducer(vocabulary)
        self._rules = Tokenizer.from_str(vocabulary.text_rules)
        split_config = json.loads(vocabulary.text_rules)["pre_tokenizer"][
            "pretokenizers"
        ][0]
        self._piece = regex.compile(split_config["pattern"]["Regex"])
        self._special = vocabulary.special
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._marker = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, text: bytes) -> Iterator[bytes]:
        """Yield the packed token ids of a UTF-8 text, one chunk at a time."""
        start = 0
        while start < len(text):
            space_match = _SPACE.search(text, start + CHUNK_SIZE)
            end = space_match.end() if space_match else len(text)
            yield b"".join(map(self.__getitem__, text[start:end].split()))
            start = end

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if text.isalpha() and text.islower() and max(text) < _END_OF_LATIN:
            packed_ids = self._transduced(word)
        else:
            packed_ids = b"".join(self._split(text))
        if len(word) <= CACHE_MAX_WORD_BYTES:
            if len(self) >= CACHE_MAX_WORDS:
                self.clear()
            self[word] = packed_ids
        return packed_ids

    def _split(self, word: str) -> Iterator[bytes]:
        for part in self._marker.split(word):
            if part in self._special:
                yield struct.pack("<I", self._special[part])
            elif max(part, default="") < _END_OF_LATIN:
                for piece in self._piece.findall(part.lower()):
                    use_cache = piece.isalpha() and piece != word
                    yield (
                        self[piece.encode()]
                        if use_cache
                        else self._transduced(piece.encode())
                    )
            else:
                normalized = self._rules.normalizer.normalize_str(part)
                for _, (start, end) in self._rules.pre_tokenizer.pre_tokenize_str(
                    normalized
                ):
                    yield self._transduced(normalized[start:end].encode())

    def _transduced(self, piece: bytes) -> bytes:
        tokens = self._transducer.feed(piece) + self._transducer.finish()
        return struct.pack(f"<{len(tokens)}I", *tokens)


class Decoder:
    """Incrementally decodes token ids to text, skipping out-of-vocabulary ids.

    Buffers the bytes that can't be emitted yet: an incomplete UTF-8 sequence, or a trailing space
    that is dropped if the text ends there. Malformed sequences are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool) -> None:
        char_to_byte = {char: byte for byte, char in enumerate(get_byte_alphabet())}

        def token_to_bytes(token: str) -> bytes:
            if not readable or token in vocabulary.special:
                return token.encode() + b" "
            stem = token.removesuffix(vocabulary.word_end)
            return bytes(map(char_to_byte.get, stem)) + (b" " if stem != token else b"")

        self._spellings = pa.array(map(token_to_bytes, vocabulary.names), pa.binary())
        self.pending = b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token ids and return the text that is fully decoded."""
        token_bytes = self._spellings.take(ids[ids < len(self._spellings)])
        data = (
            self.pending
            + bytes(token_bytes.buffers()[2] or b"")[: token_bytes.total_values_length]
        )
        text, n_consumed = codecs.utf_8_decode(
            data.removesuffix(b" "), "replace", False
        )
        self.pending = data[n_consumed:]
        return text

    def finish(self) -> str:
        """Flush the buffer and return the remaining text."""
        data, self.pending = self.pending, b""
        return data.removesuffix(b" ").decode(errors="replace")

    def decode(self, packed_ids: bytes) -> str:
        ids = np.frombuffer(packed_ids, "<u4")
        chunks = [
            self.feed(ids[start : start + CHUNK_SIZE])
            for start in range(0, len(ids), CHUNK_SIZE)
        ]
        return "".join(chunks) + self.finish()


def get_byte_alphabet() -> list[str]:
    """Return the character for each byte in token strings. Visible characters map to themselves."""
    substitutes = map(chr, range(256, 512))
    byte_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in byte_chars
    ]


def _apply_tokenizer(
    df: DataFrame,
    vocabulary: Vocabulary,
    input_col: str,
    output_cols: dict[str, str],
    readable: bool,
) -> DataFrame:
    get_vocabulary = broadcast_model(df.sparkSession, vocabulary)

    def process_batches(batches: Batches) -> Iterator[Columns]:
        encoder = decoder = None
        for batch in slice_batches(batches, column=input_col):
            columns = columns_of(batch)
            values = batch[input_col].cast(pa.binary()).fill_null(b"").to_pylist()
            if "token_ids" in output_cols:
                encoder = Encoder(get_vocabulary()) if encoder is None else encoder
                columns["token_ids"] = values = [
                    b"".join(encoder.encode(text)) for text in values
                ]
                columns["n_tokens"] = [
                    len(packed_ids) // ID_BYTES for packed_ids in values
                ]
            if "decoded" in output_cols:
                decoder = decoder or Decoder(get_vocabulary(), readable)
                columns["decoded"] = [
                    decoder.decode(packed_ids) for packed_ids in values
                ]
            yield columns

    passthrough_cols = [
        name for name in df.columns if name.lower() not in (input_col, *output_cols)
    ]
    output_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in output_cols.items()
    )
    return map_batches(
        df, process_batches, extend_schema(df, passthrough_cols, output_ddl)
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    def get_step_types(stage: str, steps_key: str) -> list[str]:
        return [step["type"] for step in (spec[stage] or {}).get(steps_key, [])]

    unsupported_options = ("single_word", "normalized")
    if not (
        spec["model"].get("end_of_word_suffix")
        and get_step_types("normalizer", "normalizers")
        == ["NFC", "Replace", "Lowercase"]
        and get_step_types("pre_tokenizer", "pretokenizers") == ["Split", "ByteLevel"]
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "expected a lower-casing, byte-level BPE tokenizer with word ends"
        )
