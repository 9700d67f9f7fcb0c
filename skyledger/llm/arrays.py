"""NumPy and Arrow helpers for the work that operators do inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Offsets of the runs of rows that are equal in all ``columns``, which must not be empty."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(columns[0])]])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most ``limit``. A larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        )
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], least_bytes: int
) -> Iterator[pa.Table]:
    """Consecutive batches as tables, each of which ends as soon as it holds ``least_bytes``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= least_bytes:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def release_memory() -> None:
    """Give back what earlier work has freed. Workers are reused, and their allocators keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that looks random: the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose cells are the raw bytes of ``values`` between ``offsets``."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, data])


def from_binary_array(cells: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """The bytes of a binary or string column without nulls, end to end, read as ``dtype``."""
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    if len(cells) == 0:
        return np.empty(0, dtype)
    cells = cells.cast(pa.large_binary())
    _, offsets, data = cells.buffers()
    first, last = np.frombuffer(offsets, np.int64)[
        [cells.offset, cells.offset + len(cells)]
    ]
    return np.frombuffer(data[first:last], dtype)


def to_single_row_list(values: pa.Array) -> pa.Array:
    """A list column of one row, which holds all ``values``."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``to_cells`` for non-negative integers, at seven bits a byte, so small ones take one."""
    widths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    places = starts[:-1]
    while len(values):
        goes_on = values > 127
        data[places] = (values & 127) | (goes_on << 7)
        longer = np.flatnonzero(goes_on)
        values = values[longer] >> 7
        places = places[longer] + 1
    return to_binary_array(data, starts[offsets])


def decode_varints(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The integers of all cells that ``to_varint_cells`` made, end to end."""
    data = from_binary_array(cells, np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(data < 128) + 1])[:-1]
    values = (data[starts] & 127).astype(np.int64)
    longer = np.flatnonzero(data[starts] > 127)
    step = 1
    while len(longer):
        more = data[starts[longer] + step]
        values[longer] |= (more & 127).astype(np.int64) << (7 * step)
        longer, step = longer[more > 127], step + 1
    return values
