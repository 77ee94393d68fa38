"""DuckDB SQL fragments shared by the `sql` modules, which define each job's expected output.

The reference queries favor readability over performance. The tests compare each job's output
against them.
"""

from html.entities import name2codepoint

WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"

_MARKUP = r"(?is)(?:<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>)+"
_ENTITY_NAMES = ",".join(f"&{name};" for name in name2codepoint)
_STRING_LITERAL = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""


def parse_date_sql(text: str) -> str:
    return rf"""CAST(CASE
        WHEN regexp_matches({text}, '^\d{{4}}-\d\d-\d\d') THEN try_strptime(left({text}, 10), '%Y-%m-%d')
        WHEN regexp_matches({text}, '^\d{{8}}') THEN try_strptime(left({text}, 8), '%Y%m%d') END AS DATE)"""


def parse_dashed_date_sql(text: str) -> str:
    return f"if({text}[5] = '-', {parse_date_sql(text)}, NULL)"


def month_start_sql(day: str) -> str:
    return f"CAST(date_trunc('month', {day}) AS DATE)"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_key_sql(text: str) -> str:
    return f"nullif({strip_sql(text)}, '')"


def normalize_email_sql(text: str) -> str:
    """Trim and lowercase an email. U+0130 is special-cased because DuckDB drops the dot that Unicode preserves."""
    return f"lower(replace({normalize_key_sql(text)}, chr(304), 'i' || chr(775)))"


def blanked(value: str) -> str:
    return f"coalesce(nullif(nullif(CAST({value} AS VARCHAR), 'nan'), 'None'), '')"


def parse_price_sql(text: str) -> str:
    return rf"CAST(CASE WHEN regexp_full_match({text}, '\d{{1,16}}(\.\d\d?)?') THEN {text} END AS DECIMAL(18,2))"


def _unescape_sql(body: str) -> str:
    return rf"""array_to_string(list_transform(
        regexp_extract_all({body}, '\\x..|\\u....|\\.|[^\\]+'),
        lambda part: CASE WHEN regexp_matches(part, '^\\[xu]') THEN chr(CAST('0x' || part[3:] AS INT))
                          WHEN part[1] = '\' THEN part[2:] ELSE part END), '')"""


def relation_id_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d+|\[\d+(, {_STRING_LITERAL})?\]')
        THEN CAST(regexp_extract({text}, '\d+') AS BIGINT) END"""


def relation_label_sql(text: str) -> str:
    return _unescape_sql(
        rf"nullif(regexp_extract({text}, '^\[\d+, ({_STRING_LITERAL})\]$', 1), '')[2:-2]"
    )


def parse_tag_list_sql(text: str) -> str:
    return f"coalesce(TRY_CAST({text} AS BIGINT[]), [])"


def dict_entry_sql(text: str, key: str) -> str:
    """Extract a top-level string value from a dict literal. Supports at most one level of nested dicts."""
    top_level = rf"regexp_replace({text}[2:], '\{{[^{{}}]*\}}', '0', 'g')"
    entry = _unescape_sql(
        f"nullif(regexp_extract({top_level}, '''{key}'': ({_STRING_LITERAL})', 1), '')[2:-2]"
    )
    return f"CASE WHEN ends_with({top_level}, '}}') THEN {entry} END"


def _visible_text_sql(html: str) -> str:
    return rf"""array_to_string(list_transform(
        regexp_extract_all(regexp_replace(coalesce({html}, ''), '{_MARKUP}', ' ', 'g'), '&#?\w+;|&|[^&]+'),
        lambda part: CASE
            WHEN regexp_full_match(part, '&#\d+;') THEN chr(CAST(part[3:-2] AS INT))
            WHEN regexp_full_match(part, '&#[xX][0-9a-fA-F]+;') THEN chr(CAST('0x' || part[4:-2] AS INT))
            ELSE coalesce(chr({list(name2codepoint.values())}[list_position(split('{_ENTITY_NAMES}', ','), part)]),
                          part) END), '')"""


def plain_text_sql(html: str) -> str:
    return strip_sql(_visible_text_sql(html))


def single_spaced_text_sql(html: str) -> str:
    return f"trim(regexp_replace({_visible_text_sql(html)}, '{WHITESPACE_PATTERN}+', ' ', 'g'))"


DOCUMENTS = """(
    SELECT record_id, feed, pulled_at, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS parsed FROM api_records))"""


def feed_records(feed: str) -> str:
    return f"(SELECT *, doc ->> 'id' AS id FROM {DOCUMENTS} WHERE feed = '{feed}' AND doc IS NOT NULL)"


def latest_feed_records_sql(feed: str) -> str:
    return f"""(
        SELECT * FROM {feed_records(feed)} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC, record_id DESC) = 1)"""
