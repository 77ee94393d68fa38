"""Strict JSON object parsing using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.expressions import bind

_END_SENTINEL = "end of document"


def parse_json_object(text: Column | str) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one complete JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is wrapped
    in an array with a sentinel, which is the second element only if nothing else follows the object.
    """
    wrapped = F.concat(
        F.lit("["), F.btrim(text, F.lit(" \t\r\n")), F.lit(f',"{_END_SENTINEL}"]')
    )

    def unwrap(parsed: Column) -> Column:
        is_complete = F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return F.when(is_complete, F.try_variant_get(parsed, "$[0]", "variant"))

    return bind(
        wrapped,
        lambda raw: F.when(raw.startswith("[{"), bind(F.try_parse_json(raw), unwrap)),
    )


def field(document: Column | str, name: str, data_type: str = "variant") -> Column:
    """Extract a top-level field as `data_type`, returning null if it is missing or cannot be cast.

    Objects and arrays extracted as strings are serialized to JSON.
    """
    return F.try_variant_get(document, f"$.{name}", data_type)


def get_string_field(document: Column | str, name: str) -> Column:
    """Return a top-level field if it is a JSON string, otherwise null."""
    is_string = F.schema_of_variant(field(document, name)) == "STRING"
    return F.when(is_string, field(document, name, "string"))


def get_number_field(document: Column | str, name: str, data_type: str) -> Column:
    """Return a top-level field if it is a JSON number, otherwise null."""
    is_number = F.schema_of_variant(field(document, name)).rlike(
        "^(BIGINT|DECIMAL|DOUBLE)"
    )
    return F.when(is_number, field(document, name, data_type))
