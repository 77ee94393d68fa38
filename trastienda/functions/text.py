"""String normalization for join keys, names and contact details."""

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.expressions import as_column

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Placeholder strings that upstream exports use for null values.
NULL_PLACEHOLDERS = ("nan", "None")

MIN_PHONE_DIGITS = 8


def _build_accent_map() -> dict[str, str]:
    """Map each accented lowercase Latin letter to its base letter."""
    letters = map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in letters
        if letter.islower()
    }
    return {letter: base for letter, base in base_letters.items() if base != letter}


_ACCENT_MAP = _build_accent_map()


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def normalize_key(key: Column | str) -> Column:
    """Cast a join key to a trimmed string. Blank keys become null so they never match."""
    return F.nullif(strip(as_column(key).cast("string")), F.lit(""))


def normalize_email(email: Column | str) -> Column:
    return F.lower(normalize_key(email))


def normalize_phone(phone: Column | str) -> Column:
    """Return the digits of a phone number, or null if there are too few to use as an identifier."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def blank_nulls(value: Column | str) -> Column:
    """Cast a value to string for comparison, replacing nulls and null placeholders with ''."""
    text = as_column(value).cast("string")
    return F.when(~text.isin(*NULL_PLACEHOLDERS), text).otherwise("")


def text_fingerprint(text: Column | str) -> Column:
    """Return a compact comparison key: the string itself if under 64 bytes, otherwise its SHA-256 hash."""
    return F.when(F.octet_length(text) >= 64, F.sha2(text, 256)).otherwise(
        as_column(text)
    )


def fold_text(text: Column | str) -> Column:
    """Lowercase Latin text and remove its accents, whether precomposed or combining."""
    unaccented = F.translate(
        F.lower(text), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    return F.regexp_replace(unaccented, r"\p{M}+", "")


def replace_all(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Apply literal string replacements in order."""
    result = as_column(text)
    for old, new in replacements.items():
        result = F.replace(result, F.lit(old), F.lit(new))
    return result


def character(code_point: Column) -> Column:
    """Convert a Unicode code point to a character, returning null for surrogates and out-of-range values."""
    is_valid = code_point.between(0, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    byte_order_mark = F.lit("0000FEFF")
    encoded = F.unhex(F.concat(byte_order_mark, F.lpad(F.hex(code_point), 8, "0")))
    return F.when(is_valid, F.decode(encoded, "UTF-32"))
