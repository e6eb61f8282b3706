"""Expressions on array columns that avoid the quadratic cost which the obvious forms have on long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once. Used inside a lambda, a plain expression is computed per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(end: Column, step: Column | int = 1) -> Column:
    """0, step, 2 * step and so on below the end. Unlike `sequence`, it never counts down."""
    return F.when(end > 0, F.sequence(F.lit(0), end - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def scan(
    values: Column, start: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """The start and every state that a fold over the values passes through. It copies them, so keep the values few."""
    return F.aggregate(
        values,
        F.array(start),
        lambda states, value: F.concat(
            states, F.array(step(F.element_at(states, -1), value))
        ),
    )


def cumulative_sum(lengths: Column) -> Column:
    """Where each of some pieces ends if they are laid end to end: the sum of the lengths up to and with its own."""
    zero = F.lit(0).cast("bigint")

    def add(total: Column, length: Column) -> Column:
        return total + length

    def in_blocks(values: Column) -> Column:
        width = F.sqrt(F.size(values)).cast("int") + 1
        return F.transform(
            indices(F.size(values), width),
            lambda first: F.slice(values, first + 1, width),
        )

    def within_blocks(blocks: Column, block_starts: Column) -> Column:
        return F.transform(
            blocks,
            lambda block, i: F.slice(
                scan(block, block_starts[i], add), 2, F.size(block)
            ),
        )

    def of_blocks(blocks: Column) -> Column:
        block_starts = scan(
            blocks, zero, lambda total, block: F.aggregate(block, total, add)
        )
        return F.flatten(
            let(block_starts, lambda starts: within_blocks(blocks, starts))
        )

    return let(let(lengths, in_blocks), of_blocks)
