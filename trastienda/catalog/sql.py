"""DuckDB reference queries that compute the expected output of the catalog jobs from the raw tables."""

from trastienda.functions.sql import (
    blanked,
    feed_records,
    relation_id_sql,
    relation_label_sql,
    plain_text_sql,
    parse_price_sql,
    single_spaced_text_sql,
    parse_tag_list_sql,
)

_TRACKED_COLUMNS = [
    *("title", "variant_title", "status", "variant_price", "variant_compare_at_price"),
    *("variant_sku", "tags", "vendor", "product_type", "body_html"),
]

LATEST_PULL = "(SELECT DISTINCT * FROM store_variants WHERE pulled_at = (SELECT max(pulled_at) FROM store_variants))"

_CLEAN_VARIANTS = f"""(
    SELECT variant_id, id,
           if(coalesce(variant_title, 'nan') IN ('nan', 'None', 'Default Title'), title,
              title || ' - ' || variant_title) AS product_key,
           * EXCLUDE (variant_id, id) REPLACE ({plain_text_sql("body_html")} AS body_html)
    FROM (SELECT DISTINCT * FROM store_variants))"""

_COMPARED_VARIANTS = f"""(
    SELECT *, lag(now) OVER (PARTITION BY variant_id ORDER BY pulled_at) AS before
    FROM (SELECT *, [{", ".join(map(blanked, _TRACKED_COLUMNS))}] AS now FROM {_CLEAN_VARIANTS}))"""

ERP_TAG_DIMENSION_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, doc ->> 'name' AS name FROM {feed_records("tags")}
WHERE id IS NOT NULL AND pulled_at = (SELECT max(pulled_at) FROM api_records WHERE feed = 'tags')
QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
"""

ERP_PRODUCT_ATTRIBUTES_SQL = f"""
SELECT id, coalesce(default_code, code) AS sku,
       {relation_id_sql("product_tmpl_id")} AS parent_id, {relation_label_sql("product_tmpl_id")} AS parent_name,
       {relation_id_sql("categ_id")} AS category_id, {relation_label_sql("categ_id")} AS category,
       {parse_tag_list_sql("all_product_tag_ids")} AS tag_ids, tag_ids[1] AS first_tag
FROM erp_products
"""

PRODUCT_CATALOG_SYNC_SQL = f"""
SELECT changed.* EXCLUDE (pulled_at, now, before) REPLACE (
           inserted.id AS id, inserted.created_at AS created_at, inserted.handle AS handle,
           inserted.published_at AS published_at)
FROM (FROM {_COMPARED_VARIANTS} WHERE now IS DISTINCT FROM before
      QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY variant_id)) AS changed
JOIN (FROM {_COMPARED_VARIANTS} WHERE before IS NULL) AS inserted USING (variant_id)
"""

PRODUCT_CATALOG_EXPORT_SQL = f"""
SELECT * EXCLUDE (pulled_at), 1536 AS embedding_size FROM {_CLEAN_VARIANTS}
WHERE pulled_at = (SELECT max(pulled_at) FROM store_variants)
"""

VARIANT_TABLE_UPSERT_SQL = f"""
SELECT variant_id, coalesce(old.title, new.title) AS title,
       if(new.id IS NULL, old.variant_price, new.variant_price) AS variant_price,
       if(new.id IS NULL, old.variant_compare_at_price, new.variant_compare_at_price) AS variant_compare_at_price,
       new.status
FROM (SELECT DISTINCT * FROM store_variants WHERE pulled_at = (SELECT min(pulled_at) FROM store_variants)) AS old
FULL JOIN {LATEST_PULL} AS new USING (variant_id)
"""

VARIANT_PRICE_HISTORY_SQL = f"""
WITH offers AS (
    SELECT DISTINCT variant_id, pulled_at, {parse_price_sql("variant_price")} AS price, status FROM store_variants),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY variant_id ORDER BY pulled_at)
              - row_number() OVER (PARTITION BY variant_id, price, status ORDER BY pulled_at) AS run
    FROM offers)
SELECT variant_id, min(pulled_at) AS valid_from,
       lead(min(pulled_at)) OVER (PARTITION BY variant_id ORDER BY min(pulled_at)) AS valid_to,
       price, status, count(*) AS pulls
FROM runs GROUP BY variant_id, price, status, run
"""

CATALOG_SYNC_AUDIT_SQL = f"""
SELECT pulled_at, rows_before, incoming, inserted, updated, incoming - inserted - updated AS unchanged,
       rows_before + inserted - incoming AS absent, rows_before + inserted AS rows_after
FROM (SELECT pulled_at, count(*) AS incoming, count(*) FILTER (before IS NULL) AS inserted,
             count(*) FILTER (now <> before) AS updated,
             (SELECT count(DISTINCT variant_id) FROM store_variants WHERE pulled_at < pull.pulled_at) AS rows_before
      FROM {_COMPARED_VARIANTS} AS pull GROUP BY pulled_at)
"""

CATALOG_FIELD_CHANGES_SQL = f"""
SELECT * FROM (
    SELECT variant_id, pulled_at, unnest({_TRACKED_COLUMNS}) AS field, unnest(before) AS old_value, unnest(now) AS new_value
    FROM {_COMPARED_VARIANTS})
WHERE old_value <> new_value
"""

PRODUCT_TEXT_SQL = (
    f"SELECT variant_id, pulled_at, body_html AS body_text FROM {_CLEAN_VARIANTS}"
)

ARTICLE_TEXT_SQL = f"""
SELECT record_id, CAST(id AS BIGINT) AS post_id, {single_spaced_text_sql("doc ->> 'body_html'")} AS body_text,
       {single_spaced_text_sql("doc ->> 'summary_html'")} AS summary_text
FROM {feed_records("posts")} WHERE id IS NOT NULL
"""


def _latest_per_pull(feed: str) -> str:
    return f"""(
        FROM {feed_records(feed)} WHERE id IS NOT NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY id, pulled_at))"""


def _post_timestamp(name: str) -> str:
    return f"TRY_CAST(left(post.doc ->> '{name}', 19) AS TIMESTAMP) AS {name}"


BLOG_SYNC_SQL = f"""
WITH pulled AS (
    SELECT post_id AS id, post.doc ->> 'title' AS title, post.doc ->> 'body_html' AS body_html, body_text,
           post.doc ->> 'summary_html' AS summary_html, summary_text, post.doc ->> 'author' AS author,
           {_post_timestamp("created_at")}, {_post_timestamp("updated_at")}, {_post_timestamp("published_at")},
           post.doc ->> 'tags' AS tags, post.doc ->> 'handle' AS handle,
           blog.doc ->> 'title' AS blog_title, blog.doc ->> 'handle' AS blog_handle, post.pulled_at
    FROM {_latest_per_pull("posts")} AS post
    JOIN {_latest_per_pull("blogs")} AS blog ON blog.id = (post.doc ->> 'blog_id') AND blog.pulled_at = post.pulled_at
    JOIN ({ARTICLE_TEXT_SQL}) AS article ON article.record_id = post.record_id),
changes AS (
    SELECT * REPLACE (first(created_at) OVER pulls AS created_at, first(tags) OVER pulls AS tags)
    FROM (SELECT *, [{blanked("title")}, {blanked("body_html")}, {blanked("updated_at")}] AS now FROM pulled)
    WINDOW pulls AS (PARTITION BY id ORDER BY pulled_at)
    QUALIFY now IS DISTINCT FROM lag(now) OVER pulls)
SELECT * EXCLUDE (pulled_at, now) FROM changes QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY id)
"""

BLOG_SYNC_AUDIT_SQL = f"""
WITH pulled AS (
    SELECT post.id, post.pulled_at, blog.id IS NULL AS unknown_blog, post.doc ->> 'title' AS title,
           post.doc ->> 'body_html' AS body_html, {_post_timestamp("updated_at")}
    FROM {_latest_per_pull("posts")} AS post
    LEFT JOIN {_latest_per_pull("blogs")} AS blog ON blog.id = (post.doc ->> 'blog_id') AND blog.pulled_at = post.pulled_at),
outcomes AS (
    SELECT pulled_at, CASE WHEN unknown_blog THEN 'skipped' WHEN lag(now) OVER pulls IS NULL THEN 'inserted'
                           WHEN now = lag(now) OVER pulls THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM (SELECT *, [{blanked("title")}, {blanked("body_html")}, {blanked("updated_at")}] AS now FROM pulled)
    WINDOW pulls AS (PARTITION BY id, unknown_blog ORDER BY pulled_at)
    UNION ALL
    SELECT pulled_at, 'rejected' FROM api_records
    WHERE feed = 'posts' AND record_id NOT IN (SELECT record_id FROM {feed_records("posts")} WHERE id IS NOT NULL))
SELECT pulled_at,
       (SELECT count(*) FROM outcomes WHERE outcome = 'inserted' AND pulled_at < pull.pulled_at) AS rows_before,
       count(*) FILTER (outcome <> 'rejected') AS incoming, count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated, count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'rejected') AS rejected,
       (SELECT count(*) FROM outcomes WHERE outcome = 'inserted' AND pulled_at <= pull.pulled_at) AS rows_after
FROM outcomes AS pull GROUP BY pulled_at
"""
