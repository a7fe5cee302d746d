"""Layered maps, in which a higher layer overrides a lower one even if its value is null.

Layers are ordered from lowest to highest precedence and must not be null; see ``map_or_empty``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    try_element_at,
    when,
)


def string_map(entries: dict[str, Column | str]) -> Column:
    """Build a ``map<string,string>`` from literal keys and literal or column values."""
    flattened = [lit(item) for entry in entries.items() for item in entry]
    return create_map(*flattened).cast("map<string,string>")


def map_or_empty(entries: Column) -> Column:
    """Replace null with an empty map."""
    return coalesce(entries, string_map({}))


def has_key(layers: Sequence[Column], key: Column) -> Column:
    """Check whether any layer contains the key."""
    conditions = (map_contains_key(layer, key) for layer in layers)
    return reduce(lambda acc, condition: acc | condition, conditions, lit(False))


def top_value(layers: Sequence[Column], key: Column) -> Column:
    """Return the value from the highest layer that contains the key, or null if none does."""
    value = try_element_at(layers[0], key)
    for layer in layers[1:]:
        value = when(map_contains_key(layer, key), layer[key]).otherwise(value)
    return value


def unshadowed_entries(layer: Column, higher_layers: Sequence[Column]) -> Column:
    """Return the entries of a layer that no higher layer overrides."""
    return map_filter(layer, lambda key, _: ~has_key(higher_layers, key))


def merge_layers(*layers: Column) -> Column:
    """Merge the layers into one map, taking each key's value from the highest layer that has it."""
    lower_layers = [
        unshadowed_entries(layer, layers[i:]) for i, layer in enumerate(layers[:-1], 1)
    ]
    return map_concat(*lower_layers, layers[-1])
