"""Running numpy code over a text column, a bounded amount of text at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import tillstar.llm

# The arrays made from this much text stay in the processor's cache. A longer text is a chunk of its own.
CHUNK_BYTES = 2**19

# This package's code travels with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(tillstar.llm)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive slices of whole texts, each of about `CHUNK_BYTES`. There is one even of no texts."""
    filled = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // CHUNK_BYTES
    )
    cuts = np.flatnonzero(np.diff(filled)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def chunked_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A function of Arrow arrays, the first of them texts, as a function of columns.

    The function is broadcast with whatever it is bound to, such as a model, whose size the caller must have bounded.
    """
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(function))

    def over_chunks(*columns: pa.Array) -> pa.Array:
        local = cloudpickle.loads(shared.value)
        return pa.concat_arrays(
            [
                local(*(column[chunk] for column in columns))
                for chunk in iter_chunk_slices(columns[0])
            ]
        )

    over_chunks.__name__ = function.__name__
    return F.arrow_udf(over_chunks, result_type)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Arrays of one length as an array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(
    rows: np.ndarray, values: pa.Array | np.ndarray, row_count: int
) -> pa.ListArray:
    """One list per row, from values and the ascending numbers of the rows that they belong to."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )
