"""General-purpose helpers for building column expressions."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """Return ``value`` unchanged, evaluated once per row however often it is used downstream.

    Predicate pushdown inlines a column's expression into every filter that references it, which
    would parse the same text several times. A generator acts as an optimization barrier. Like any
    generator, this must be the top-level expression of its column.
    """
    return F.explode(F.array(value))


def lookup(mapping: Mapping[str, object], key: Column, value_type: str) -> Column:
    """Look up ``key`` in a small, constant ``mapping``, returning null if it is missing."""
    literal_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return literal_map.cast(f"map<string,{value_type}>")[key]
