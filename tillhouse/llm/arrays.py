"""NumPy helpers for ragged arrays: variable-length strings or lists stored in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

UINT64_MAX = np.uint64(2**64 - 1)
# LOW_BIT_MASKS[n] has its n lowest bits set.
LOW_BIT_MASKS = np.array([2**bits - 1 for bits in range(65)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of equal non-zero values. Runs never cross an offset."""
    is_boundary = np.append(run_start_mask(values), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(values[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def split_spans(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each span, left to right, into chunks of at most ``max_length``."""
    chunk_counts = -((starts - ends) // max_length)
    starts = np.repeat(starts, chunk_counts) + max_length * concat_ranges(
        0, chunk_counts
    )
    return starts, np.minimum(starts + max_length, np.repeat(ends, chunk_counts))


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def make_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract each span of ``values`` into an Arrow binary array. Spans may overlap."""
    if len(starts) and np.all(ends[:-1] <= starts[1:]):
        return make_binary_array(values, np.column_stack([starts, ends]).ravel()).take(
            2 * np.arange(len(starts))
        )
    views = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(values))
    return make_binary_array(
        views.flatten().to_numpy(), lengths_to_offsets(ends - starts)
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at every position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    blocks = sliding_uint64(data)
    hashes = blocks[starts] & LOW_BIT_MASKS[8 * np.minimum(ends - starts, 8)]
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_block_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_block_counts)
    block_idx = concat_ranges(1, extra_block_counts)
    positions = starts[span_idx] + 8 * block_idx
    extra_blocks = (
        blocks[positions] & LOW_BIT_MASKS[8 * np.minimum(ends[span_idx] - positions, 8)]
    )
    np.add.at(
        hashes,
        span_idx,
        mix64(extra_blocks + block_idx.astype(np.uint64) * GOLDEN_GAMMA),
    )
    return mix64(hashes)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
