"""Task-side helpers to split Arrow text batches into size-bounded blocks and convert to and from flat NumPy arrays."""

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tablewright.llm.arrays import run_starts

BLOCK_BYTES = 1 << 20


def iter_block_slices(
    texts: pa.Array, target_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each under `target_bytes` excluding its last text. Texts are never split."""
    starts = bounds_from_sizes(pc.binary_length(texts).to_numpy() + 1)[:-1]
    return (
        slice(*span)
        for span in pairwise([*run_starts(starts // target_bytes).tolist(), len(texts)])
    )


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes and their offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` without copying it, using `bounds` as the value offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from `values`, using `bounds` as the list offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def remembered[Result](function: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize `function` like `functools.cache`, but keep it serializable to workers without this library installed."""
    cache = {}

    @wraps(function)
    def wrapper(*args: object) -> Result:
        if args not in cache:
            cache[args] = function(*args)
        return cache[args]

    return wrapper


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that calls `factory` once per Python worker and caches the result.

    `factory` is broadcast along with everything it references. If a worker is lost, its replacement builds its own copy.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create
