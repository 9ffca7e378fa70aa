"""Quote state tracking within a *chunk*: consecutive lines of a file read by a single task.

A line's `quoting` is a bitmask of the flags below. Record boundaries also depend on two inputs
from outside the chunk: whether it starts inside a quoted field, and whether a field that is open
at its end is closed later.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmood.kernels.arrays import find_runs

# Parsed from the start of a record, the line ends inside a quoted field.
OPENS_QUOTE = 1
# Parsed from inside a quoted field, the line ends inside that field or a later one.
QUOTE_STAYS_OPEN = 2
# Parsed from inside a quoted field, the line has a closing quote (CLOSES_QUOTE), and the field
# ends immediately after that quote (CLOSES_FIELD).
CLOSES_QUOTE = 4
CLOSES_FIELD = 8
# The line contains only a line terminator. Set by `to_chunks`.
_EMPTY_LINE = 16


def to_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group lines into chunks and summarise each for all four cases of `2 * start + gets_closed`."""
    for batch_idx, batch in enumerate(batches):
        path_ids = batch["path"].dictionary_encode().indices.to_numpy()
        for first, end in pairwise(
            [*find_runs(path_ids, batch["offset"].to_numpy())[0], len(batch)]
        ):
            chunk = batch.slice(first, end - first)
            lines = chunk["value"]
            is_empty = pc.is_in(lines, pa.array(["", "\r"])).to_numpy(
                zero_copy_only=False
            )
            quoting = chunk["quoting"].to_numpy() + is_empty * np.int8(_EMPTY_LINE)
            states = [
                _compute_quote_state(quoting, *case)
                for case in product((False, True), repeat=2)
            ]
            closing_flags = quoting[quoting & CLOSES_QUOTE > 0]
            summary = {
                "path": chunk["path"][:1],
                "offset": chunk["offset"][:1],
                "number": pa.array([batch_idx], pa.int32()),
                "lines": pa.ListArray.from_arrays([0, len(lines)], lines),
                "quoting": [quoting.tobytes()],
                "closes_well": pa.array(
                    [_first_or_none(closing_flags & CLOSES_FIELD > 0)], pa.bool_()
                ),
                "ends_open": [[int(is_open[-1]) for is_open in states]],
                "n_records": [
                    [_starts_record(quoting, is_open).sum() for is_open in states]
                ],
            }
            yield pa.record_batch(summary)


def to_spans(quoting: pa.Array, start: pa.Array, gets_closed: pa.Array) -> pa.Array:
    """Return each chunk's record spans: `first` and `last` line, and a running `started` count.

    `is_whole` is false for records that cross a chunk boundary. The line text is not needed.
    """
    spans = [
        *map(
            _find_record_spans,
            *(column.to_pylist() for column in (quoting, start, gets_closed)),
        )
    ]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, spans)]), pa.concat_arrays(spans)
    )


def _find_record_spans(flags: bytes, start: int, gets_closed: bool) -> pa.StructArray:
    quoting = np.frombuffer(flags, np.int8)
    is_open = _compute_quote_state(quoting, bool(start), gets_closed)
    starts_record = _starts_record(quoting, is_open)
    boundaries = np.flatnonzero(np.r_[True, ~is_open[1:-1], True]).astype(np.int32)
    starts = boundaries[:-1]
    spans = {
        "first": starts,
        "last": boundaries[1:] - 1,
        "started": np.cumsum(starts_record, dtype=np.int32)[starts],
        "is_whole": ~is_open[starts] & ~is_open[boundaries[1:]],
    }
    return (
        pa.record_batch(spans)
        .filter(starts_record[starts] | is_open[starts])
        .to_struct_array()
    )


def _compute_quote_state(
    quoting: np.ndarray, start: bool, gets_closed: bool
) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last one.

    An open quote only continues a record on the next line if its closing quote ends a field.
    """
    closing_lines = np.flatnonzero(quoting & CLOSES_QUOTE)
    is_valid_close = np.append(quoting[closing_lines] & CLOSES_FIELD > 0, gets_closed)
    can_continue = is_valid_close[np.cumsum(quoting & CLOSES_QUOTE > 0)]
    open_if_outside = np.append(start, can_continue & (quoting & OPENS_QUOTE > 0))
    open_if_inside = np.append(start, can_continue & (quoting & QUOTE_STAYS_OPEN > 0))
    # Each line preserves the state, toggles it, or resets it regardless of the incoming state.
    n_toggles = np.cumsum(open_if_outside & ~open_if_inside)
    last_reset = np.maximum.accumulate(
        (open_if_outside == open_if_inside) * np.arange(len(n_toggles))
    )
    return open_if_outside[last_reset] ^ ((n_toggles - n_toggles[last_reset]) % 2 == 1)


def _starts_record(quoting: np.ndarray, is_open: np.ndarray) -> np.ndarray:
    return ~is_open[:-1] & (quoting & _EMPTY_LINE == 0)


def _first_or_none(flags: np.ndarray) -> bool | None:
    return bool(flags[0]) if len(flags) else None
