"""Parsers for Python literals stored in string columns. Input is matched and rewritten, never evaluated."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.documents import parse_json_object, get_string_field
from trastienda.functions.expressions import as_column, bind
from trastienda.functions.text import character, replace_all

_INTEGER = r"-?\d++"
_STRING = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_RELATION = (
    rf"(?s)^\s*(?:{_INTEGER}|\[\s*{_INTEGER}\s*(?:,\s*({_STRING})\s*)?,?\s*\])\s*\z"
)
_INTEGER_LIST = rf"^\s*\[\s*(?:{_INTEGER}\s*(?:,\s*{_INTEGER}\s*)*+,?\s*)?\]\s*\z"
_STRING_OR_SYNTAX = rf"""(?s){_STRING}|[^'"]++|."""
_ESCAPE_OR_TEXT = (
    r"(?s)\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U\p{XDigit}{8}|[0-7]{1,3}|.)|[^\\]+"
)

# Regex replacements, applied in order, that convert the unquoted parts of a Python literal to JSON.
_SYNTAX_TO_JSON = (
    (r"\b(?:null|true|false)\b", "?"),
    (r"([-\w.]++)(?=\s*:)", '"$1"'),
    (r"\b(?:None|True|False)\b", "null"),
    (r",\s*(?=[\]}])", ""),
)


def _decode_escape(piece: Column) -> Column:
    body = F.substr(piece, F.lit(2))
    hex_code_point = F.conv(F.substr(piece, F.lit(3)), 16, 10).cast("bigint")
    decoded = (
        F.when(~piece.startswith("\\"), piece)
        .when(body.rlike("^[xuU].."), bind(hex_code_point, character))
        .when(body.rlike("^[0-7]"), bind(F.conv(body, 8, 10).cast("bigint"), character))
        .when(
            body.rlike(r"""^[abfnrtv'"\\]"""),
            F.translate(body, "abfnrtv", "\a\b\f\n\r\t\v"),
        )
    )
    return F.coalesce(decoded, piece)


def unescape(body: Column) -> Column:
    """Decode backslash escapes in the body of a string literal. Unknown escapes are left unchanged."""

    def decode(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(_ESCAPE_OR_TEXT), 0)
        decoded = F.array_join(F.transform(tokens, _decode_escape), "")
        return F.when(text.contains("\\"), decoded).otherwise(text)

    return bind(body, decode)


def _strip_quotes(literal: Column) -> Column:
    return F.when(literal != "", literal.substr(F.lit(2), F.length(literal) - 2))


def relation_id(text: Column | str) -> Column:
    """Extract the ID from an `[id, 'label']` pair, a single-integer list or a bare integer; otherwise return null."""
    text = as_column(text)
    return F.when(text.rlike(_RELATION), F.regexp_extract(text, _INTEGER, 0)).try_cast(
        "bigint"
    )


def relation_label(text: Column | str) -> Column:
    """Extract the unescaped label from an `[id, 'label']` pair; otherwise return null."""
    return unescape(bind(F.regexp_extract(text, _RELATION, 1), _strip_quotes))


def integer_list(text: Column | str) -> Column:
    """Parse a list of integers such as `[1, 4]`, returning an empty array for any other input."""
    text = as_column(text)
    validated = F.when(text.rlike(_INTEGER_LIST), text).otherwise("")
    return F.regexp_extract_all(validated, F.lit(_INTEGER), 0).try_cast("array<bigint>")


def first_tag(text: Column | str) -> Column:
    return F.get(integer_list(text), 0)


def _token_to_json(token: Column) -> Column:
    """Convert one token to JSON. Strings keep their Python escapes, so only requested values need decoding."""
    body = replace_all(_strip_quotes(token), {"\\": "\\\\", '"': '\\"', "\t": "\\t"})
    syntax = F.translate(token, "()'\"", "[]??")
    for pattern, replacement in _SYNTAX_TO_JSON:
        syntax = F.regexp_replace(syntax, pattern, replacement)
    return (
        F.when(token.isin(": ", ", "), token)
        .when(token.rlike("(?s)^['\"]."), F.concat(F.lit('"'), body, F.lit('"')))
        .otherwise(syntax)
    )


def parse_dict_literal(text: Column | str, keys: Sequence[str]) -> Column:
    """Parse a dict literal into a struct of the given top-level keys, returning null if it is malformed.

    Missing and non-string values become null fields.
    """

    def extract_fields(document: Column) -> Column:
        values = (unescape(get_string_field(document, key)).alias(key) for key in keys)
        return F.when(document.isNotNull(), F.struct(*values))

    tokens = F.regexp_extract_all(text, F.lit(_STRING_OR_SYNTAX), 0)
    return bind(
        parse_json_object(F.array_join(F.transform(tokens, _token_to_json), "")),
        extract_fields,
    )
