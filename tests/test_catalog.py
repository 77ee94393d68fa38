"""Tests for the catalog jobs, using small inputs with hand-computed results."""

import json
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from tests.support import (
    assert_rows,
    make_landing_records,
    get_physical_plan,
    list_files,
    to_sorted_tuples,
)
from trastienda import catalog
from trastienda.catalog.posts import get_post_table
from trastienda.catalog.variants import (
    get_catalog_export,
    get_description_cache,
    get_variant_table,
)
from trastienda.sources.exports import read_csv

FEBRUARY, MARCH, APRIL = (datetime(2025, month, 1) for month in (2, 3, 4))


def variant(variant_id: str, pulled_at: datetime = FEBRUARY, **overrides) -> dict:
    return {
        "variant_id": variant_id,
        "id": "1",
        "title": "Serum",
        "pulled_at": pulled_at,
        **overrides,
    }


def make_marker_encoder(marker: float):
    """Return a stub encoder factory whose vectors are filled with `marker` to identify the sync that wrote them."""
    return lambda: lambda texts: [[marker] * 1536 for _ in texts]


def make_failing_encoder():
    return lambda: lambda texts: 1 / 0


def test_embeds_only_new_and_changed_variants(spark, raw, root):
    first_pull = [
        variant(
            variant_id,
            variant_price="1",
            variant_inventory_quantity=1,
            handle="first",
            body_html="<p>a</p>",
        )
        for variant_id in ("repriced", "restocked", "gone")
    ]
    second_pull = [
        variant("new", MARCH, handle="second"),
        variant("repriced", MARCH, variant_price="2", handle="second", body_html="a"),
        variant(
            "restocked",
            MARCH,
            variant_price="1",
            variant_inventory_quantity=9,
            body_html="<b>a</b>",
            tags="nan",
        ),
    ]
    catalog.product_catalog_sync(
        spark, raw(store_variants=first_pull), root, make_marker_encoder(1)
    )
    data_dir = raw(store_variants=first_pull + second_pull + second_pull)
    with pytest.raises(PythonException):
        catalog.product_catalog_sync(spark, data_dir, root, make_failing_encoder())
    assert get_variant_table(spark, root).read().count() == 3

    catalog.product_catalog_sync(spark, data_dir, root, make_marker_encoder(2))
    stored_df = get_variant_table(spark, root).read()
    assert_rows(
        stored_df.select(
            "variant_id", "handle", "variant_inventory_quantity", stored_df.embedding[0]
        ),
        [
            ("new", "second", None, 2.0),
            ("repriced", "first", None, 2.0),
            ("restocked", "first", 1, 1.0),
            ("gone", "first", 1, 1.0),
        ],
    )
    files_before = list_files(root)
    catalog.product_catalog_sync(spark, data_dir, root, make_failing_encoder())
    assert list_files(root) == files_before

    catalog.product_catalog_export(spark, data_dir, root, make_failing_encoder())
    schema = {
        "variant_id": "string",
        "variant_inventory_quantity": "int",
        "embedding": "string",
    }
    exported = to_sorted_tuples(
        read_csv(spark, get_catalog_export(spark, root).folders(), schema)
    )
    expected = [("new", None, 2), ("repriced", None, 2), ("restocked", 9, 1)]
    assert [
        (variant_id, quantity, json.loads(embedding)[0])
        for variant_id, quantity, embedding in exported
    ] == expected


@pytest.mark.parametrize(
    ("keep", "default_key"), [(False, "Serum"), (True, "Serum - Default Title")]
)
def test_placeholder_variant_title_requires_exact_match(spark, raw, keep, default_key):
    expected_keys = {
        "Default Title": default_key,
        None: "Serum",
        "nan": "Serum",
        "nano": "Serum - nano",
        "": "Serum - ",
    }
    data_dir = raw(
        store_variants=[
            variant(str(title), variant_title=title) for title in expected_keys
        ]
    )
    synced_df = catalog.product_catalog_sync(spark, data_dir, keep_default_title=keep)
    assert_rows(synced_df.select("variant_title", "product_key"), expected_keys.items())


def test_reads_stored_embeddings_without_reencoding(spark, raw):
    data_dir = raw(
        store_variants=[variant("a"), variant("a", MARCH, variant_title="1 L")]
    )
    embeddings_df = catalog.product_embeddings(
        spark, data_dir, make_encoder=make_marker_encoder(3)
    )
    assert to_sorted_tuples(embeddings_df) == [("a", "Serum - 1 L", [3.0] * 1536)]
    assert "Python" not in get_physical_plan(embeddings_df)


def test_erp_links_track_product_master_and_persist_across_syncs(spark, raw, root):
    variants = [
        variant("padded", variant_sku="\xa0A1 "),
        variant("blank", variant_sku=" "),
    ]
    products = [
        {"id": 7, "code": "A1"},
        {"id": 9, "code": "A1\t", "product_tmpl_id": "8"},
        {"id": 10, "code": ""},
    ]
    data_dir = raw(store_variants=variants, erp_products=products)
    catalog.product_catalog_sync(spark, data_dir, root, make_marker_encoder(1))
    linked_df = catalog.catalog_erp_link(spark, data_dir, root)
    expected = [(" ", None, None, None), ("\xa0A1 ", 9, 8, "A1")]
    assert (
        to_sorted_tuples(
            linked_df, "variant_sku", "erp_id", "erp_parent_id", "erp_code"
        )
        == expected
    )
    files_before = list_files(root)
    catalog.catalog_erp_link(spark, data_dir, root)
    assert list_files(root) == files_before

    def read_padded_variant() -> list[tuple]:
        stored_df = (
            get_variant_table(spark, root).read().filter("variant_id = 'padded'")
        )
        return to_sorted_tuples(stored_df.select("erp_id", stored_df.embedding[0]))

    data_dir = raw(
        store_variants=[variant("padded", MARCH, variant_sku="\xa0A1 ", status="draft")]
    )
    catalog.product_catalog_sync(spark, data_dir, root, make_marker_encoder(2))
    assert read_padded_variant() == [(9, 2)]
    catalog.catalog_erp_link(spark, data_dir, root)
    assert read_padded_variant() == [(None, 2)]


def test_timestamp_format_change_does_not_update_post(spark, raw, root):
    def make_pull(pulled_at: datetime, *posts: dict) -> list[dict]:
        blogs = make_landing_records(
            "blogs", [{"id": 1, "title": f"blog of month {pulled_at.month}"}], pulled_at
        )
        return blogs + make_landing_records(
            "posts",
            [{"blog_id": 1, "tags": str(pulled_at.month), **p} for p in posts],
            pulled_at,
        )

    first_pull = make_pull(
        FEBRUARY,
        {"id": 1, "updated_at": "2024-01-05 10:00:00"},
        {"id": 2, "body_html": "<p>a</p>"},
    )
    second_pull = make_pull(
        MARCH,
        {"id": 1, "updated_at": "2024-01-05T10:00:00-03:00", "title": "None"},
        {"id": 2, "body_html": "<b>a</b>"},
        {"id": 3, "blog_id": 404},
    )
    catalog.blog_sync(spark, raw(api_records=first_pull), root, make_marker_encoder(1))
    data_dir = raw(api_records=first_pull + second_pull)
    catalog.blog_sync(spark, data_dir, root, make_marker_encoder(2))
    catalog.blog_sync(spark, data_dir, root, make_failing_encoder())
    stored_df = get_post_table(spark, root).read()
    assert_rows(
        stored_df.select(
            "id", "body_text", "tags", "blog_title", stored_df.title_embedding[0]
        ),
        [(1, "", "2", "blog of month 2", 1.0), (2, "a", "2", "blog of month 3", 2.0)],
    )


def test_syncs_late_arriving_rows_from_same_pull(spark, raw, root):
    catalog.product_catalog_sync(spark, raw(store_variants=[variant("early")]), root)
    synced_df = catalog.product_catalog_sync(
        spark, raw(store_variants=[variant("early"), variant("late")]), root
    )
    assert to_sorted_tuples(synced_df, "variant_id") == [("early",), ("late",)]


def test_reverted_price_starts_new_validity_period(spark, raw):
    price_by_pull = {
        datetime(2025, 1, 1): "5",
        FEBRUARY: "5.00",
        MARCH: "nan",
        APRIL: "5",
    }
    data_dir = raw(
        store_variants=2
        * [
            variant("a", pulled_at, variant_price=price)
            for pulled_at, price in price_by_pull.items()
        ]
    )
    history_df = catalog.variant_price_history(spark, data_dir).select(
        "valid_from", "valid_to", "price", "pulls"
    )
    assert_rows(
        history_df,
        [
            (datetime(2025, 1, 1), MARCH, 5, 2),
            (MARCH, APRIL, None, 1),
            (APRIL, None, 5, 1),
        ],
    )


def test_dimensions_are_fully_refreshed(spark, raw, root):
    catalog.erp_product_dimension(spark, raw(erp_products=[{"id": 1}]), root)
    tags = [
        *make_landing_records("tags", [{"id": 1, "name": "gone"}], FEBRUARY),
        *make_landing_records(
            "tags", [{"id": 2, "name": "old"}, {"id": 2, "name": ""}, {"id": 3}], MARCH
        ),
    ]
    data_dir = raw(
        erp_products=[{"id": 2, "code": " 007", "barcode": "", "categ_id": "False"}],
        api_records=tags,
    )
    products_df = catalog.erp_product_dimension(spark, data_dir, root)
    assert to_sorted_tuples(products_df, "id", "code", "barcode", "categ_id") == [
        (2, " 007", None, "False")
    ]
    assert to_sorted_tuples(catalog.erp_tag_dimension(spark, data_dir, root)) == [
        (2, ""),
        (3, None),
    ]


def test_incremental_sync_with_late_and_corrected_records_matches_full_refresh(
    spark, raw, root
):
    def make_posts(pulled_at: datetime, *id_title_pairs: tuple[int, str]) -> list[dict]:
        rows = (
            {
                "id": n,
                "blog_id": 1,
                "title": title,
                "body_html": 50 * title,
                "tags": title,
            }
            for n, title in id_title_pairs
        )
        return make_landing_records("posts", rows, pulled_at)

    blogs = [
        record
        for pulled_at in (FEBRUARY, MARCH)
        for record in make_landing_records("blogs", [{"id": 1}], pulled_at)
    ]
    on_time = (
        blogs
        + make_posts(FEBRUARY, (1, "x"))
        + make_posts(MARCH, (1, "x"), (2, "old"), (4, "second"))
    )
    catalog.blog_sync(spark, raw(api_records=on_time), root, make_marker_encoder(1))
    corrected = on_time + make_posts(MARCH, (2, "corrected"))
    catalog.blog_sync(spark, raw(api_records=corrected), root, make_marker_encoder(2))
    data_dir = raw(
        api_records=corrected + make_posts(FEBRUARY, (3, "late"), (4, "first"))
    )
    synced_df = catalog.blog_sync(spark, data_dir, root, make_marker_encoder(2))
    assert to_sorted_tuples(synced_df) == to_sorted_tuples(
        catalog.blog_sync(spark, data_dir)
    )
    catalog.blog_sync(spark, data_dir, root, make_failing_encoder())
    stored_df = get_post_table(spark, root).read()
    expected = [
        (1, "x", "x", 1),
        (2, "corrected", "corrected", 2),
        (3, "late", "late", 2),
        (4, "second", "first", 2),
    ]
    assert_rows(
        stored_df.select("id", "title", "tags", stored_df.title_embedding[0]), expected
    )
    assert all(
        body == 50 * title
        for title, body in to_sorted_tuples(stored_df, "title", "body_html")
    )


def test_inserts_late_arriving_variant_from_earlier_pull(spark, raw, root):
    on_time = [variant("a"), variant("b", MARCH)]
    catalog.product_catalog_sync(spark, raw(store_variants=on_time), root)
    synced_df = catalog.product_catalog_sync(
        spark, raw(store_variants=[*on_time, variant("late")]), root
    )
    assert to_sorted_tuples(synced_df, "variant_id") == [("a",), ("b",), ("late",)]
    assert get_description_cache(get_variant_table(spark, root)).count() == 1


def test_counts_and_logs_changes_when_variant_is_missing_from_a_pull(spark, raw):
    long_text = 20 * "wax & "
    variants = [
        *2
        * [
            variant("back", body_html=f"<p>{long_text}a</p>", tags="nan", vendor="None")
        ],
        variant("back", APRIL, body_html=f"{long_text}b", tags="new"),
        variant("same", body_html=f"<b>{long_text.replace('&', '&amp;')}</b>"),
        variant("same", MARCH, body_html=long_text, variant_inventory_quantity=3),
        variant("new", APRIL),
    ]
    data_dir = raw(store_variants=variants)
    expected_counts = [
        (FEBRUARY, 0, 2, 2, 0, 0, 0, 2),
        (MARCH, 2, 1, 0, 0, 1, 1, 2),
        (APRIL, 2, 2, 1, 1, 0, 1, 3),
    ]
    assert_rows(catalog.catalog_sync_audit(spark, data_dir), expected_counts)
    expected_changes = [
        ("back", APRIL, "body_html", f"{long_text}a", f"{long_text}b"),
        ("back", APRIL, "tags", "", "new"),
    ]
    assert_rows(catalog.catalog_field_changes(spark, data_dir), expected_changes)


def test_skipped_post_is_compared_with_last_accepted_version(spark, raw):
    def make_post(post_id: int, title: str | None = None, blog_id: int = 1) -> dict:
        return {"id": post_id, "blog_id": blog_id, "title": title}

    records = [
        record
        for pulled_at in (FEBRUARY, APRIL)
        for record in make_landing_records("blogs", [{"id": 1}], pulled_at)
    ]
    # The truncated payloads are synthetic.
    records += make_landing_records(
        "posts", ['{"id": 1', '{"id": 1', {"title": "no id"}], datetime(2025, 1, 1)
    )
    records += make_landing_records(
        "posts",
        [make_post(1, "draft"), make_post(1), make_post(2), make_post(3, blog_id=404)],
        FEBRUARY,
    )
    records += make_landing_records("posts", [make_post(1, "unseen")], MARCH)
    records += make_landing_records(
        "posts", [make_post(1, "nan"), make_post(2, "edited"), make_post(3)], APRIL
    )
    assert_rows(
        catalog.blog_sync_audit(spark, raw(api_records=records)),
        [
            (datetime(2025, 1, 1), 0, 0, 0, 0, 0, 0, 3, 0),
            (FEBRUARY, 0, 3, 2, 0, 0, 1, 0, 2),
            (MARCH, 2, 1, 0, 0, 0, 1, 0, 2),
            (APRIL, 2, 3, 1, 1, 1, 0, 0, 3),
        ],
    )


def test_price_table_data_survives_loss_of_metastore_entry(spark, raw, root):
    variants = [variant("a"), variant("b", MARCH, status="active"), variant("c", APRIL)]
    for num_pulls in (2, 3):
        spark.sql("DROP TABLE IF EXISTS restarted_prices")
        prices_df = catalog.variant_table_upsert(
            spark, raw(store_variants=variants[:num_pulls]), root, "restarted_prices"
        )
    assert to_sorted_tuples(prices_df, "variant_id", "status") == [
        ("a", None),
        ("b", "active"),
        ("c", None),
    ]


def test_upsert_overwrites_prices_with_null_and_preserves_title(spark, raw):
    first_pull = [
        variant(
            variant_id, variant_price="1", variant_compare_at_price="2", status="draft"
        )
        for variant_id in ("a", "gone")
    ]
    latest = variant("a", APRIL, title="Renamed", variant_price="3", status="active")
    prices_df = catalog.variant_table_upsert(
        spark,
        raw(store_variants=[*first_pull, variant("between", MARCH), latest, latest]),
    )
    assert_rows(
        prices_df,
        [("a", "Serum", "3", None, "active"), ("gone", "Serum", "1", "2", None)],
    )
