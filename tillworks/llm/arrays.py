"""Array column expressions with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return an array whose element i is the sum of the first i `numbers`, from 0 to their total.

    Appending copies the array, so long arrays are summed in chunks, and each chunk is then offset
    by the total of the preceding chunks.
    """

    def naive_prefix_sums(values: Column) -> Column:
        return aggregate(
            values,
            array(lit(0)),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def chunk_prefix_sums(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_CHUNK_SIZE))
        return transform(
            starts, lambda start: naive_prefix_sums(F.slice(values, start, _CHUNK_SIZE))
        )

    def merge_chunks(chunks: Column) -> Column:
        return let(
            naive_prefix_sums(transform(chunks, lambda chunk: element_at(chunk, -1))),
            lambda offsets: flatten(
                transform(
                    chunks,
                    lambda chunk, i: transform(
                        F.slice(chunk, 1, _CHUNK_SIZE), lambda x: x + offsets[i]
                    ),
                )
            ),
        )

    return let(let(numbers, chunk_prefix_sums), merge_chunks)
