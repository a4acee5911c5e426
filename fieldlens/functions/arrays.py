"""Helpers for expressions over arrays and literals."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    call_function,
    concat,
    element_at,
    flatten,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), func)[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, such as a map of arrays, from Python lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def sorted_csv(values: Column) -> Column:
    """Deduplicate and sort an array of strings, then join it with commas."""
    return array_join(sort_array(array_distinct(values)), ",")


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in a sorted array by binary search; 0 for null."""

    def search_step(count: Column, power: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), power)
        return when(get(sorted_values, candidate - 1) <= value, candidate).otherwise(
            count
        )

    powers = sequence(log2(size(sorted_values) + 1).cast("int"), lit(0))
    return aggregate(powers, lit(0), search_step)


def start_offsets(lengths: Column, block_size: int = 256) -> Column:
    """Return the start offsets of consecutive segments: the exclusive prefix sum of ``lengths``.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def scan_blocks(values: Column) -> Column:
        def get_block(index: Column) -> Column:
            return F.slice(values, index * block_size + 1, block_size)

        ids = sequence(lit(0), ((size(values) - 1) / block_size).cast("int"))
        sums = transform(
            ids, lambda n: aggregate(get_block(n), lit(0), lambda a, b: a + b)
        )
        block_starts = _starts(sums, lit(0))
        return flatten(
            transform(block_starts, lambda start, n: _starts(get_block(n), start))
        )

    def scan(values: Column) -> Column:
        single_pass = _starts(values, lit(0))
        return when(size(values) > block_size, scan_blocks(values)).otherwise(
            single_pass
        )

    return bind_once(lengths, scan)


def _starts(lengths: Column, initial_offset: Column) -> Column:
    return aggregate(
        lengths,
        array(initial_offset),
        lambda starts, length: concat(starts, array(element_at(starts, -1) + length)),
        lambda starts: F.slice(starts, 1, size(starts) - 1),
    )
