"""Build fill-in-the-middle (FIM) examples (Bavarian et al., 2022) and restore their source texts.

Each text is split at two token boundaries into a prefix, a middle and a suffix. The `form` column
gives the order of these segments in the output, each preceded by its marker: `psm`, `spm`, or
`plain` for an unchanged text.

The implementation avoids string slicing. All bytes in a segment shift by the same offset, so a
difference array over a whole batch needs three entries per text. Its cumulative sum gives every
byte's shift, a single scatter builds all outputs, and a gather from the same indices restores all
texts. No shuffle is required.

Each input row produces one output row and keeps its columns, except that any named like an output
column are replaced. A null text or `doc_id` is treated as an empty string. Texts are never
truncated, duplicate rows get identical results, and empty input produces no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmood.llm.packets import to_binary_array, concat_binary, utf8_bytes
from topicmood.llm.tasks import Columns, map_texts
from topicmood.llm.words import counts_to_bounds
from topicmood.operators.grouped import extend_schema

FIM_FORMATS = ("plain", "psm", "spm")
_PLAIN, _PSM, _SPM = range(3)
_PREFIX, _MIDDLE, _SUFFIX = range(3)
# The output order of the segments for each format.
_SEGMENT_ORDERS = np.array(
    [
        (_PREFIX, _MIDDLE, _SUFFIX),
        (_PREFIX, _SUFFIX, _MIDDLE),
        (_SUFFIX, _PREFIX, _MIDDLE),
    ]
)

_TRANSFORMED_COLUMNS = {
    "n_tokens": "bigint",
    "form": "string",
    "prefix_chars": "bigint",
    "middle_chars": "bigint",
    "output": "string",
}


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to `percent` of the texts, using suffix-first order for `spm_percent` of those.

    A token is a word with its leading whitespace, or a text's trailing whitespace. The split points
    and format are derived from the SHA-256 of `seed` and `doc_id`, so results are deterministic.
    """

    percent: int = 50
    spm_percent: int = 80
    seed: int = 42
    # The sentinel tokens inserted before the prefix, the middle and the suffix.
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must be from 0 to 100")
        if len(set(self.markers)) != 3 or any(
            map(_markers_overlap, product(self.markers, repeat=2))
        ):
            raise ValueError(
                f"three markers that can't overlap are needed, not {self.markers}"
            )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with its `n_tokens`, `form`, `prefix_chars`, `middle_chars` and `output`.

        A text stays plain if it is empty, or if it contains a marker and so couldn't be restored.
        The two lengths are measured in code points and are null for plain texts.
        """
        random_bytes = self._draws().alias("draws")
        input_df = documents.select(
            "text",
            random_bytes,
            _passthrough_struct(documents, "text", *_TRANSFORMED_COLUMNS),
        )
        output_ddl = ", ".join(
            f"{name} {sql_type}" for name, sql_type in _TRANSFORMED_COLUMNS.items()
        )
        result_df = map_texts(
            input_df,
            partial(_transform, self),
            extend_schema(input_df, ["carried"], output_ddl),
        )
        return result_df.select("carried.*", *_TRANSFORMED_COLUMNS)

    def restore(self, examples: DataFrame) -> DataFrame:
        """Add a `restored` column with the original text, rebuilt from only `output` and `form`.

        The value is null if the format is unknown or the output lacks that format's markers.
        """
        text_col = F.col("output").alias("text")
        input_df = examples.select(
            text_col, "form", _passthrough_struct(examples, "restored")
        )
        schema = extend_schema(input_df, ["carried"], "restored string")
        return map_texts(input_df, partial(_restore, self), schema).select(
            "carried.*", "restored"
        )

    def _draws(self) -> Column:
        hash_key = F.concat_ws(
            "", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")
        )
        return F.unhex(F.substring(F.sha2(hash_key, 256), 1, 32))


class _SegmentLayout:
    """The byte offsets of segments and markers in the concatenated outputs of a batch of texts.

    `sizes` holds the byte lengths of each text's prefix, middle and suffix.
    """

    def __init__(
        self, sizes: np.ndarray, formats: np.ndarray, markers: tuple[str, ...]
    ) -> None:
        self._sizes = sizes
        self._is_marked = formats != _PLAIN
        self._markers = [np.frombuffer(marker.encode(), np.uint8) for marker in markers]
        widths = sizes + np.outer(
            self._is_marked, [len(marker) for marker in self._markers]
        )
        order = _SEGMENT_ORDERS[formats]
        ends = np.cumsum(np.take_along_axis(widths, order, axis=1)).reshape(-1, 3)
        self.bounds = np.append(0, ends[:, -1])
        self._starts = np.take_along_axis(ends, np.argsort(order), axis=1) - sizes

    def places(self) -> np.ndarray:
        """Return the output offset of every byte in the source texts."""
        source_offsets = counts_to_bounds(self._sizes)
        shifts = self._starts.ravel() - source_offsets[:-1]
        differences = np.zeros(source_offsets[-1] + 1, np.int32)
        np.add.at(
            differences,
            source_offsets[:-1],
            np.diff(shifts, prepend=0).astype(np.int32),
        )
        output_offsets = np.cumsum(differences, out=differences)[:-1]
        output_offsets += np.arange(len(output_offsets), dtype=np.int32)
        return output_offsets

    def scatter(self, data: np.ndarray) -> np.ndarray:
        output = np.empty(self.bounds[-1], np.uint8)
        output[self.places()] = data
        for marker, starts in zip(self._markers, self._starts[self._is_marked].T):
            output[starts[:, None] + np.arange(-len(marker), 0)] = marker
        return output


def _transform(settings: FillInMiddle, batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].fill_null("")
    data, bounds = utf8_bytes(texts)
    random_ints = (
        concat_binary(batch["draws"]).view(">u4").reshape(-1, 4).astype(np.int64)
    )

    formats = np.where(random_ints[:, 3] % 100 < settings.spm_percent, _SPM, _PSM)
    has_marker = (_find_markers(texts, settings.markers) >= 0).any(axis=1)
    is_plain = (
        (np.diff(bounds) == 0)
        | has_marker
        | (random_ints[:, 2] % 100 >= settings.percent)
    )
    formats[is_plain] = _PLAIN

    token_boundaries = _token_boundaries(data, bounds)
    first_tokens = np.searchsorted(token_boundaries, bounds)
    n_tokens = np.diff(first_tokens)
    split_points = token_boundaries[
        first_tokens[:-1, None] + np.sort(random_ints[:, :2] % (n_tokens[:, None] + 1))
    ]
    segment_bounds = np.column_stack([bounds[:-1], split_points, bounds[1:]])
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    n_chars = np.diff(
        segment_bounds - np.searchsorted(continuation_bytes, segment_bounds)
    )

    layout = _SegmentLayout(np.diff(segment_bounds), formats, settings.markers)
    return {
        "carried": batch["carried"],
        "n_tokens": n_tokens,
        "form": pa.array(FIM_FORMATS).take(formats),
        "prefix_chars": pa.array(n_chars[:, _PREFIX], mask=is_plain),
        "middle_chars": pa.array(n_chars[:, _MIDDLE], mask=is_plain),
        "output": to_binary_array(layout.scatter(data), layout.bounds),
    }


def _restore(settings: FillInMiddle, batch: pa.RecordBatch) -> Columns:
    outputs = batch["text"].fill_null("")
    data, bounds = utf8_bytes(outputs)
    lengths = np.diff(bounds)
    formats = pc.index_in(batch["form"], pa.array(FIM_FORMATS)).fill_null(-1).to_numpy()

    order = _SEGMENT_ORDERS[formats]
    marker_offsets = np.take_along_axis(
        _find_markers(outputs, settings.markers), order, axis=1
    )
    widths = np.take_along_axis(
        np.diff(marker_offsets, append=lengths[:, None]), np.argsort(order), axis=1
    )
    sizes = widths - [len(marker.encode()) for marker in settings.markers]
    is_valid_fim = (
        (formats > _PLAIN) & (marker_offsets[:, 0] == 0) & (sizes >= 0).all(axis=1)
    )
    sizes = np.where(is_valid_fim[:, None], sizes, np.outer(lengths, (1, 0, 0)))

    layout = _SegmentLayout(
        sizes, np.where(is_valid_fim, formats, _PLAIN), settings.markers
    )
    texts = to_binary_array(data[layout.places()], counts_to_bounds(sizes.sum(axis=1)))
    restored = pc.if_else(is_valid_fim | (formats == _PLAIN), texts, None)
    return {"carried": batch["carried"], "restored": restored}


def _token_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the distinct byte offsets at which a text starts or ends, or a word ends."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _find_markers(texts: pa.Array, markers: tuple[str, ...]) -> np.ndarray:
    """Return the byte offset of each marker's first occurrence in each text, or -1 if absent."""
    return np.column_stack(
        [pc.find_substring(texts, marker).to_numpy() for marker in markers]
    )


def _markers_overlap(pair: tuple[str, str]) -> bool:
    """Check if the first marker is inside the second, or has a proper suffix that starts it."""
    first, second = pair
    suffixes = (first[start:] for start in range(1, len(first)))
    return (first != second and first in second) or any(
        map(second.startswith, suffixes)
    )


def _passthrough_struct(df: DataFrame, *excluded_cols: str) -> Column:
    passthrough_cols = [f"`{name}`" for name in df.drop(*excluded_cols).columns]
    return F.struct(*passthrough_cols).alias("carried")
