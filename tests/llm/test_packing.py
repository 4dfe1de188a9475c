"""Test that packed integer lists round-trip losslessly for any bit width, chunking or slicing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesteward.llm.packing import pack, unpack
from lakesteward.llm.words import offsets

FIXED_BIT_WIDTH_LISTS = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.lists(st.integers(0, 2**bits - 1)))
)


def flatten_lists(lists: list[list]) -> list:
    return [value for values in lists for value in values]


@settings(deadline=None, database=None)
@given(st.lists(FIXED_BIT_WIDTH_LISTS, max_size=4), st.integers(0, 3))
def test_round_trip(batches, slice_start):
    packed = [
        pack(np.array(flatten_lists(lists), np.uint64), offsets(list(map(len, lists))))
        for lists in batches
    ]
    column = pa.chunked_array(packed, pa.binary())
    expected = flatten_lists(batches)[slice_start:]
    for column_slice in (column[slice_start:], column.combine_chunks()[slice_start:]):
        values, list_offsets = unpack(column_slice, np.uint64)
        assert values.tolist() == flatten_lists(expected)
        assert np.diff(list_offsets).tolist() == list(map(len, expected))


def test_pack_uses_byte_stream_split_layout():
    assert pack(np.array([0x0102, 0x0103, 0x0104])).to_pylist() == [
        bytes([2, 2, 3, 4, 1, 1, 1])
    ]
