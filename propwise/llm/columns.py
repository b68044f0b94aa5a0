"""Column expressions over arrays that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"
BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_array(text: Column) -> Column:
    """The words of a text: its longest runs without white space."""
    return F.array_remove(F.split(text, GAP, -1), "")


def running_totals(numbers: Column) -> Column:
    """Running sums of an array.

    Sums are formed within blocks and over the blocks' totals, so long arrays
    are not copied once per element.
    """
    grow = lambda sums, x: F.array_append(sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + x)
    sums = lambda array: F.aggregate(array, F.expr("cast(array() as array<int>)"), grow)
    blocks = lambda a: F.transform(F.sequence(F.lit(0), F.floor((F.size(a) - 1) / BLOCK).cast("int")),
                                   lambda b: sums(F.slice(a, b * BLOCK + 1, BLOCK)))
    whole = lambda parts: let(sums(F.transform(parts, lambda p: F.element_at(p, -1))), lambda before: F.flatten(F.transform(
        parts, lambda p, i: F.transform(p, lambda x: x + F.when(i > 0, F.get(before, i - 1)).otherwise(0)))))
    return let(numbers, lambda a: let(blocks(a), whole))
