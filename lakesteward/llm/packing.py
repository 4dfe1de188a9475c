"""Encode lists of unsigned integers as a binary column that compresses well in a shuffle.

Each value holds the integers' byte width, followed by their byte planes. The high-order planes of counts and of sorted
hashes are nearly constant. Conversion is vectorized over whole columns, so it is also efficient for many short lists.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakesteward.llm.words import offsets, concat_ranges


class RaggedArray(NamedTuple):
    """Variable-length lists stored in a flat array: list `i` is `values[borders[i]:borders[i + 1]]`."""

    values: np.ndarray
    borders: np.ndarray


def pack(values: np.ndarray, list_offsets: np.ndarray | None = None) -> pa.Array:
    """Encode each list delimited by `list_offsets` as one binary value. By default, `values` is a single list."""
    list_offsets = np.array(
        [0, len(values)] if list_offsets is None else list_offsets, np.int32
    )
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    value_bytes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
    planes = (
        pa.Array.from_buffers(
            pa.binary(),
            len(list_offsets) - 1,
            [None, pa.py_buffer(list_offsets), pa.py_buffer(plane.copy())],
        )
        for plane in value_bytes.T[:byte_width]
    )
    return pc.binary_join_element_wise(bytes([byte_width]), *planes, b"")


def unpack(column: pa.Array | pa.ChunkedArray, kind: type = np.int64) -> RaggedArray:
    """Decode a packed column without nulls into lists of 64-bit dtype `kind`. Byte widths may differ between rows."""
    if not len(column):
        return RaggedArray(np.empty(0, kind), offsets([]))
    column = pa.chunked_array(
        [column] if isinstance(column, pa.Array) else column
    ).combine_chunks()
    _, row_offsets, data = column.buffers()
    row_offsets = np.frombuffer(row_offsets, np.int32)[column.offset :][
        : len(column) + 1
    ]
    data = np.frombuffer(data, np.uint8)
    row_widths = data[row_offsets[:-1]]
    sizes = (np.diff(row_offsets) - 1) // row_widths
    positions = concat_ranges(row_offsets[:-1] + 1, sizes)
    strides = np.repeat(sizes, sizes)
    value_widths = np.repeat(row_widths, sizes)
    value_bytes = np.zeros((len(positions), 8), np.uint8)
    for plane in range(row_widths.max()):
        value_bytes[:, plane] = data.take(positions, mode="clip") * (
            value_widths > plane
        )
        positions += strides
    return RaggedArray(
        value_bytes.ravel().view("<u8").astype(kind, copy=False), offsets(sizes)
    )
