"""Tests for column expressions. All addresses, phone numbers and malformed strings are synthetic."""

import ast
import random
import time
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import create_df
from trastienda.functions import dates, documents, literals, markup, money, nested, text
from trastienda.functions.expressions import literal


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_cases(column_fn, cases, data_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        df = create_df(
            spark,
            f"n int, value {data_type}",
            [(n, value) for n, (value, _) in enumerate(cases)],
        )
        results = dict(df.select("n", column_fn(F.col("value"))).collect())
        assert [(value, results[n]) for n, (value, _) in enumerate(cases)] == cases

    return assert_cases


def test_leading_date_ignores_trailing_text_and_rejects_invalid_dates(check):
    day = date(2022, 5, 4)
    valid = [
        "2022-05-04",
        "20220504",
        "2022-05-04T23:59:59-03:00",
        "2022-05-04 junk",
        "202205041200",
    ]
    invalid = [
        None,
        "",
        " 2022-05-04",
        "2022-02-30",
        "0000-01-01",
        "04/05/2022",
        "2022-5-4",
        "2022-0504",
        "False",
    ]
    check(dates.leading_date, {**dict.fromkeys(valid, day), **dict.fromkeys(invalid)})
    check(
        lambda value: dates.leading_date(value, compact=False),
        {"2022-05-04": day, "20220504": None},
    )


def test_parse_timestamp_preserves_wall_clock_time(check):
    cases = {
        "2024-01-31T23:30:00-03:00": datetime(2024, 1, 31, 23, 30),
        "2024-01-31 23:30:00.25Z": datetime(2024, 1, 31, 23, 30, 0, 250000),
        "2024-09-08T00:30": datetime(2024, 9, 8, 0, 30),
        "20240105": datetime(2024, 1, 5),
        **dict.fromkeys(
            [None, "", "2024", "2024-01-31T25:00:00", "2024-01-31T10:00:00 later"]
        ),
    }
    check(dates.parse_timestamp, cases)
    with pytest.raises(SparkRuntimeException, match="unreadable time: soon"):
        check(lambda value: dates.parse_timestamp(value, strict=True), {"soon": None})


def test_recency_bucket_upper_bounds_are_inclusive(check):
    as_of = datetime(2025, 7, 1)
    label_by_age = {
        timedelta(days=-1): "3 meses",
        timedelta(days=90): "3 meses",
        timedelta(days=90, seconds=1): "6 meses",
        timedelta(days=547.5): "18 meses",
        timedelta(days=548): "24 meses",
        timedelta(days=1461): "más de 4 años",
    }
    cases = {
        **{as_of - age: label for age, label in label_by_age.items()},
        None: "más de 4 años",
    }
    check(lambda value: dates.recency_bucket(value, as_of), cases, "timestamp_ntz")


def test_whole_days_between_counts_24_hour_periods_across_dst(check):
    start = datetime(2024, 9, 7, 23)
    cases = {
        start + timedelta(hours=hours): hours // 24
        for hours in (0, 2, 23, 24, 47, 48, 9000)
    }
    check(
        lambda value: dates.whole_days_between(literal(start), value),
        cases,
        "timestamp_ntz",
    )


def test_keys_and_contacts_are_normalized(check):
    check(
        text.normalize_key,
        {"\xa0 a 1\t\n": "a 1", "007": "007", chr(0x3000): None, "": None, None: None},
    )
    check(text.normalize_email, {" ÁNA@Example.com ": "ána@example.com"})
    check(
        text.normalize_phone, {"(+999) 7000-01": "999700001", "1234567": None, "": None}
    )
    check(text.blank_nulls, {None: "", "nan": "", "None": "", "none": "none", " ": " "})


def test_fold_text_removes_precomposed_and_combining_accents(check):
    decomposed = "Jabo\N{COMBINING ACUTE ACCENT}n"
    check(
        text.fold_text,
        {
            "ÁCIDO Cítrico": "acido citrico",
            decomposed: "jabon",
            "BAÑO 🌿": "bano 🌿",
            None: None,
        },
    )


def test_plain_text(check):
    cases = {
        "<p>a  b</p><script>x</script><p>c &amp; d</p>": "a  b c & d",
        "a<SCRIPT a='1'>if (1 < 2) '</p>'\n</Script ><style>p {}</style><!-- <b>\n -->b": "a b",
        "<scripture>kept</scripture><script></script>": "kept",
        "pH < 6 y > 4 <3": "pH < 6 y > 4 <3",
        "&lt;b&gt; &amp;lt; &amp;amp;": "<b> &lt; &amp;",
        "&ntilde;&Ntilde;&#241;&#xF1;&#X1F33F;": "ñÑññ🌿",
        "a && b &; &amp &nope; &#; &#xD800; &#99999999999; &": "a && b &; &amp &nope; &#; &#xD800; &#99999999999; &",
        "&nbsp; a&nbsp;b <br>": "a\xa0b",
        "<b>" * 20_000 + "deep": "deep",
        None: "",
    }
    check(markup.plain_text, cases)


def test_single_spaced_text(check):
    check(
        markup.single_spaced_text,
        {" a\xa0b\tc \r\n<br> d&nbsp;": "a b c d", "<p></p>": "", None: ""},
    )


def test_parse_json_object_accepts_only_a_single_complete_object(check):
    valid = ['{"a": 1}', ' \n{"a": [1, {}]} ', "{}"]
    invalid = [
        None,
        "",
        "null",
        '"{}"',
        "[{}]",
        '{"a": 1',
        '{"a": [1',
        '{"a": "b',
        "{'a': 1}",
        '{"a": 1,}',
        "<html>",
    ]
    trailing_data = ["{} x", "{}{}", "{},{}", "{}]", "{}}"]
    cases = {
        **dict.fromkeys(valid, True),
        **dict.fromkeys(invalid + trailing_data, False),
    }
    check(lambda value: documents.parse_json_object(value).isNotNull(), cases)


def test_json_field_getters_return_null_on_type_mismatch(check):
    number_cases = {
        '{"a": 2}': 2.0,
        '{"a": 2.5}': 2.5,
        '{"a": 1e2}': 100.0,
        '{"a": "2"}': None,
        '{"a": true}': None,
    }
    check(
        lambda value: documents.get_number_field(
            documents.parse_json_object(value), "a", "double"
        ),
        number_cases,
    )
    string_cases = {
        '{"a": "2"}': "2",
        '{"a": 2}': None,
        '{"a": {}}': None,
        '{"A": "2"}': None,
    }
    check(
        lambda value: documents.get_string_field(
            documents.parse_json_object(value), "a"
        ),
        string_cases,
    )


def test_parses_relations_and_tag_lists(check):
    null_cases = dict.fromkeys(
        [None, "", "[]", "False", "[3, 'cut", "[3, False]", "['a', 3]", "print(1)"]
    )
    check(literals.relation_id, {"[3, 'a']": 3, "[1]": 1, "12": 12, **null_cases})
    check(
        literals.relation_label,
        {
            "[3, '']": "",
            r"[3, '\101\q']": r"A\q",
            "[1]": None,
            "12": None,
            **null_cases,
        },
    )
    check(
        literals.integer_list,
        {"[1, 4]": [1, 4], "[7,]": [7], "[]": [], "[1, 'a']": [], "5": [], None: []},
    )


def _random_text(rng: random.Random) -> str:
    tokens = [
        "'",
        '"',
        "\\",
        "\\x41",
        ", ",
        "]",
        "}",
        ": ",
        "None",
        "\xa0",
        "\n",
        "\t",
        "ñ",
        "🌿",
        chr(0xE0001),
    ]
    return "".join(rng.choices([*tokens, chr(0xFEFF), "\0", "a"], k=rng.randrange(8)))


def test_relation_label_round_trips_through_repr(check):
    rng = random.Random(1)
    labels = [*(_random_text(rng) for _ in range(300)), "long\\" * 20_000]
    check(literals.relation_label, {repr([1, label]): label for label in labels})


def test_parse_dict_literal_matches_literal_eval(check):
    rng = random.Random(2)

    def random_value(depth: int = 0):
        scalars = [None, True, False, -1.5e-7, 3, _random_text(rng), _random_text(rng)]
        if depth == 2:
            return rng.choice(scalars)
        inner = random_value(depth + 1)
        return rng.choice(
            [*scalars, [inner], (inner,), {"email": inner, 7: inner, None: 0}]
        )

    def get_expected_email(source: str) -> str | None:
        try:
            email = ast.literal_eval(source).get("email")
        except SyntaxError:
            return None
        return email if isinstance(email, str) else None

    complete = [
        repr(
            {"before": random_value(), "email": random_value(), "after": random_value()}
        )
        for _ in range(300)
    ]
    truncated = [source[: rng.randrange(len(source))] for source in complete]
    cases = {source: get_expected_email(source) for source in complete + truncated}
    check(
        lambda value: literals.parse_dict_literal(value, ["email"])["email"],
        {**cases, "{'email': 'a', 'b': true}": None},
    )


def test_money_mean_rounds_half_up_exactly(check):
    pairs = [
        ("0.01", 8),
        ("-0.01", 8),
        ("100.00", 3),
        ("9999999999999999.99", 1),
        ("49999999999.99", 10**15),
    ]
    cases = [
        (
            {"total": Decimal(total), "count": count},
            (Decimal(total) / count).quantize(Decimal("1e-4"), ROUND_HALF_UP),
        )
        for total, count in pairs
    ]
    check(
        lambda value: money.money_mean(value["total"], value["count"]),
        [*cases, ({"total": Decimal(0), "count": 0}, None)],
        "struct<total:decimal(38,2),count:bigint>",
    )


def test_line_amount_and_parse_price(check):
    amounts = {
        1.005: "1.01",
        -1.005: "-1.01",
        0.004: "0",
        None: "0",
        7801234567890.5: "7801234567890.5",
    }
    cases = {quantity: Decimal(amount) for quantity, amount in amounts.items()}
    check(
        lambda value: money.line_amount(value, F.lit(Decimal("1.00"))), cases, "double"
    )
    invalid_prices = dict.fromkeys(
        [None, "", "nan", "-1", "1.", "1.234", "1e3", " 1", "1\n", "1" * 17]
    )
    check(
        money.parse_price,
        {"4990": Decimal(4990), "0.5": Decimal("0.5"), **invalid_prices},
    )


def test_cart_and_note_functions(check):
    cart_type = "array<struct<sku:string,quantity:int>>"
    cart = [{"sku": "A", "quantity": 2}, {"sku": None, "quantity": 1}, None]
    check(
        nested.cart_text,
        [(cart, "[{A, 2}{None, 1}{None, None}]"), ([], "[]"), (None, "[]")],
        cart_type,
    )
    check(nested.item_count, [(cart, 3), ([], 0), (None, 0)], cart_type)
    first_note, second_note, null_note = (
        {"name": "giro", "value": value} for value in ("a", "b", None)
    )
    note_cases = [
        ([first_note, second_note, None], "b"),
        ([first_note, null_note], ""),
        ([], ""),
        (None, ""),
    ]
    check(
        lambda value: nested.get_note_value(value, "giro"),
        note_cases,
        "array<struct<name:string,value:string>>",
    )


@pytest.mark.parametrize("quantity", [float("inf"), float("nan"), 1e27])
def test_line_amount_raises_on_non_finite_or_overflowing_quantity(check, quantity):
    with pytest.raises(SparkRuntimeException, match="no amount of money"):
        check(
            lambda value: money.line_amount(value, F.lit(Decimal("1.00"))),
            {quantity: None},
            "double",
        )


def test_plain_text_cleans_large_unclosed_markup_in_linear_time(check):
    cases = {
        "a<b " * 250_000: ("a<b " * 250_000).strip(),
        "<!--" * 250_000: "<!--" * 250_000,
    }
    cases |= {"a" + "<!-- >" * 170_000: "a", "a" + "<script>" * 125_000: "a"}
    start_time = time.monotonic()
    check(markup.plain_text, cases)
    assert time.monotonic() - start_time < 30
