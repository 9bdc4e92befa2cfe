"""Arrow-to-NumPy conversion, buffer allocation and matrix multiplication helpers."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Up to this many multiplications, OpenBLAS multiplies two matrices without copying them first.
# This fast path requires AVX-512. Without it, the right matrix is copied again for every block.
_DIRECT_MATMUL_LIMIT = 1_000_000
_SIMD = np.show_config("dicts").get("SIMD Extensions", {})
_MULTIPLIES_DIRECTLY = not {"AVX512_SKX", "X86_V4"}.isdisjoint(_SIMD.get("found", ()))
_CACHE_LINE_BYTES = 64


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a 1-D NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(vectors).reshape(len(vectors), -1)


def aligned_empty(shape: tuple[int, ...], dtype) -> np.ndarray:
    """Like ``np.empty``, but cache-line aligned so SIMD accesses don't cross cache lines."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + n_bytes].view(dtype).reshape(shape)


class Workspace:
    """Named buffers reused across batches, since first access to newly allocated memory is slow."""

    def __init__(self, dtype):
        self.dtype, self._buffers = dtype, {}

    def take(self, name: str, *shape: int) -> np.ndarray:
        """Return an aligned array that is valid until the next call with the same ``name``."""
        size = math.prod(shape)
        if name not in self._buffers or len(self._buffers[name]) < size:
            self._buffers[name] = aligned_empty((size,), self.dtype)
        return self._buffers[name][:size].reshape(shape)


def blocked_matmul(
    left: np.ndarray, right: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``left @ right``, in row blocks if the CPU supports the no-copy fast path."""
    if out is None:
        out = aligned_empty((len(left), right.shape[1]), left.dtype)
    block_rows = (
        max(_DIRECT_MATMUL_LIMIT // right.size // 4 * 4, 4)
        if _MULTIPLIES_DIRECTLY
        else len(left)
    )
    for start in range(0, len(left), block_rows):
        np.matmul(
            left[start : start + block_rows], right, out=out[start : start + block_rows]
        )
    return out
