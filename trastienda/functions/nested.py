"""Helpers for the nested struct and array columns of order documents."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from trastienda.functions.expressions import as_column, quoted


def get_nested_value(
    root: Column | str, *path: str | int, default: object = ""
) -> Column:
    """Return the value at a path of field names and array indices, or `default` if it is missing or null."""
    value = as_column(root)
    for key in path:
        value = F.get(value, key) if isinstance(key, int) else value[key]
    return F.coalesce(value, F.lit(default))


def get_note_value(notes: Column | str, name: str) -> Column:
    """Return the value of the last note whose name matches exactly, or '' if there is none."""
    matching_notes = F.filter(notes, lambda note: note["name"] == name)
    return get_nested_value(F.try_element_at(matching_notes, F.lit(-1)), "value")


def item_count(items: Column | str) -> Column:
    """Sum the item quantities, returning 0 for a null or empty array."""
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(
        items, zero, lambda acc, item: acc + F.coalesce(item["quantity"], zero)
    )
    return F.coalesce(total, zero)


def cart_text(items: Column | str) -> Column:
    """Format the items in array order as `[{A, 2}{B, 1}]`, using `None` for a null SKU or quantity."""

    def format_item(item: Column) -> Column:
        parts = (
            F.coalesce(item[name].cast("string"), F.lit("None"))
            for name in ("sku", "quantity")
        )
        return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))

    return F.concat_ws("", F.lit("["), F.transform(items, format_item), F.lit("]"))


def _iter_leaf_columns(
    value: Column, data_type: DataType, name: str, separator: str
) -> Iterator[Column]:
    if not isinstance(data_type, StructType):
        yield value.alias(name)
        return
    for child in data_type.fields:
        yield from _iter_leaf_columns(
            value[child.name],
            child.dataType,
            f"{name}{separator}{child.name}",
            separator,
        )


def flatten_struct(df: DataFrame, column: str, separator: str = "_") -> DataFrame:
    """Flatten a struct column into one column per leaf field, named after its path. Arrays are not exploded."""
    other_cols = [quoted(name) for name in df.columns if name != column]
    leaf_cols = _iter_leaf_columns(
        F.col(quoted(column)), df.schema[column].dataType, column, separator
    )
    return df.select(*other_cols, *leaf_cols)
