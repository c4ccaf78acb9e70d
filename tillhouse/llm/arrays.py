"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or 0 for an empty segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets; the inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert numeric lists to the rows of a zero-padded matrix with at least `width` columns."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def portions(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts that exceed `chunk_bytes` by at most one text, to bound a task's memory use."""
    offsets = run_offsets(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    )
    return map(slice, offsets[:-1], offsets[1:])


def iter_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield each batch in chunks, as sliced by `portions`.

    Python workers are reused, so unused Arrow memory is released after each batch.
    """
    for texts in batches:
        yield from (texts[chunk_slice] for chunk_slice in portions(texts, chunk_bytes))
        pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by `key` so that no key spans two batches."""
    pending = []
    for batch in batches:
        last_run_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_run_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)
