"""Plain-text extraction from HTML."""

import json
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.expressions import as_column, bind
from trastienda.functions.text import character, strip

# Matches consecutive comments, tags, and script or style elements with their content. Any other '<' is text.
# An unclosed comment, script or style extends to the end of the input.
_MARKUP_RUN = r"(?is)(?:<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1\s*+>|\z)|[a-z/!?][^>]*+>))++"


def _entity_code_point(entity: Column) -> Column:
    """Return the code point for an entity (the text between '&' and ';'), or null if it is not recognized."""
    named_entities = F.from_json(F.lit(json.dumps(name2codepoint)), "map<string,int>")
    return (
        F.when(~entity.startswith("#"), F.try_element_at(named_entities, entity))
        .when(entity.rlike(r"^#0*\d{1,7}\z"), F.substr(entity, F.lit(2)).cast("int"))
        .when(
            entity.rlike(r"^#[xX]0*\p{XDigit}{1,6}\z"),
            F.conv(F.substr(entity, F.lit(3)), 16, 10).cast("int"),
        )
    )


def _decode_after_ampersand(segment: Column) -> Column:
    """Decode the entity at the start of a segment that followed '&', or restore the '&' if there is none."""
    semicolon_pos = F.instr(segment, ";")
    decoded_char = bind(
        _entity_code_point(F.substring_index(segment, ";", 1)), character
    )
    decoded_segment = F.when(
        semicolon_pos > 0, F.concat(decoded_char, F.substr(segment, semicolon_pos + 1))
    )
    return F.coalesce(decoded_segment, F.concat(F.lit("&"), segment))


def decode_entities(text: Column | str) -> Column:
    """Decode numeric and HTML 4 named entities in a single pass, so '&amp;lt;' becomes '&lt;'."""
    segments = F.transform(
        F.split(text, "&"),
        lambda segment, index: F.when(index == 0, segment).otherwise(
            _decode_after_ampersand(segment)
        ),
    )
    return F.array_join(segments, "")


def _extract_visible_text(html: Column | str) -> Column:
    """Strip markup and decode entities. Matching stops at the last '>' to avoid quadratic scans of unclosed tags."""
    tail = F.substring_index(html, ">", -1)
    head = F.left(as_column(html), F.length(html) - F.length(tail))
    return F.coalesce(
        decode_entities(F.concat(F.regexp_replace(head, _MARKUP_RUN, " "), tail)),
        F.lit(""),
    )


def plain_text(html: Column | str) -> Column:
    """Convert HTML to text, replacing each run of markup with a space. Inner whitespace is kept; null becomes ''."""
    return strip(_extract_visible_text(html))


def single_spaced_text(html: Column | str) -> Column:
    """Convert HTML to text like `plain_text`, collapsing consecutive whitespace to a single space."""
    return F.trim(
        F.regexp_replace(_extract_visible_text(html), r"(?U)\s{2,}|[\s&&[^ ]]", " ")
    )
