"""Work on every innermost field of a table, inside structs, lists and maps too."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from vitrina.functions.encoding import repair_encoding


@dataclass(frozen=True)
class Leaf:
    """An innermost field: its dotted path, its type, and its values in one row.

    ``values`` takes the column the walk began at and gives an array: one value
    for a plain field, one for each element of a list.  A field of a null struct
    is null; a null list has no elements.
    """

    path: str
    type: DataType
    values: Callable[[Column], Column]


def leaves(kind: DataType, path: str = "") -> Iterator[Leaf]:
    """The innermost fields of a type, in schema order."""
    if isinstance(kind, StructType):
        for field in kind.fields:
            for leaf in leaves(field.dataType, f"{path}.{field.name}" if path else field.name):
                yield Leaf(leaf.path, leaf.type, _of_field(field.name, leaf))
    elif isinstance(kind, ArrayType):
        for leaf in leaves(kind.elementType, path):
            yield Leaf(leaf.path, leaf.type, _of_elements(kind, leaf))
    elif isinstance(kind, MapType):
        for leaf in leaves(ArrayType(kind.valueType), path):
            yield Leaf(leaf.path, leaf.type, _of_map(leaf))
    else:
        yield Leaf(path, kind, F.array)


def _of_field(name: str, leaf: Leaf) -> Callable[[Column], Column]:
    return lambda struct: leaf.values(struct.getField(name))


def _of_elements(kind: ArrayType, leaf: Leaf) -> Callable[[Column], Column]:
    return lambda items: F.flatten(F.transform(F.coalesce(items, F.array().cast(kind)), lambda item: leaf.values(item)))


def _of_map(leaf: Leaf) -> Callable[[Column], Column]:
    return lambda entries: leaf.values(F.map_values(entries))


def table_leaves(df: DataFrame) -> list[tuple[Leaf, Column]]:
    """Each innermost field of a table with the array of its values in a row."""
    return [(leaf, leaf.values(F.col(f"`{field.name}`")))
            for field in df.schema.fields for leaf in leaves(field.dataType, field.name)]


def null_counts(df: DataFrame, group: str) -> DataFrame:
    """Per group and innermost field, how many values there are and how many are null.

    All fields are counted in one pass.  A field without any value has no row.
    """
    fields = table_leaves(df.drop(group))
    counted = df.groupBy(group).agg(*[
        F.struct(F.lit(leaf.path).alias("campo"), F.sum(F.size(values)).alias("total"),
                 F.sum(F.size(F.filter(values, lambda v: v.isNull()))).alias("nulos")).alias(f"c{i}")
        for i, (leaf, values) in enumerate(fields)])
    return counted.select(group, F.inline(F.array(*[f"c{i}" for i in range(len(fields))]))).where("total > 0")


def map_strings(value: Column, kind: DataType, change: Callable[[Column], Column]) -> Column:
    """``value`` with every text in it changed and its form kept; map keys stay."""
    if isinstance(kind, StringType):
        return change(value)
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[
            map_strings(value.getField(f.name), f.dataType, change).alias(f.name) for f in kind.fields]))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda v: map_strings(v, kind.elementType, change))
    if isinstance(kind, MapType):
        return F.transform_values(value, lambda _, v: map_strings(v, kind.valueType, change))
    return value


def repair_strings(df: DataFrame) -> DataFrame:
    """The table with mis-encoded text repaired in every text field, nested ones included."""
    return df.select(*[map_strings(F.col(f"`{f.name}`"), f.dataType, repair_encoding).alias(f.name)
                       for f in df.schema.fields])


def repaired_values(df: DataFrame, *keys: str) -> DataFrame:
    """Each different text that ``repair_strings`` changes, by key columns and field.

    Texts are repaired after repeated ones are merged.
    """
    def named(path: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(path).alias("campo"), v.alias("antes")))

    texts = F.concat(*[named(leaf.path, values) for leaf, values in table_leaves(df) if isinstance(leaf.type, StringType)])
    # Text that needs repair holds a character from U+00C2 to U+00F4.
    suspect = F.filter(texts, lambda t: t["antes"].rlike("[\\x{C2}-\\x{F4}]"))
    stored = df.select(*keys, F.inline(suspect)).distinct()
    return stored.withColumn("despues", repair_encoding(F.col("antes"))).where("antes <> despues")
