"""Text and array column expressions. They run in the JVM, in near-linear time per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

from tillwise.functions.columns import ColumnOrName

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced inside a lambda for every array element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regular expression, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: ColumnOrName) -> Column:
    """Split text into an array of words, preserving order."""
    return find_matches(null_to_empty(text), f"{NON_SPACE}+")


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text."""
    return size(words(text)).cast("long")


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if there are none."""
    return when(start < stop, sequence(start, stop - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    The stride doubles in each pass. Appending to an accumulator would copy it for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        n_passes = length(F.bin(size(array)))
        return aggregate(index_range(lit(0), n_passes), array, scan_step)

    return let(values, scan)


def prefix_sum(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array."""
    return prefix_scan(values, lambda acc, x: acc + x)
