"""Maintain the blog post table, including plain text and title embeddings."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.catalog.descriptions import with_article_text
from trastienda.functions.dates import parse_timestamp
from trastienda.functions.documents import field
from trastienda.functions.text import text_fingerprint
from trastienda.operators.changes import PullSource, SyncCounts, sync_table
from trastienda.operators.embedding import EncoderFactory, embed_column, hashing_encoder
from trastienda.operators.keyed import latest_by, join_skewed
from trastienda.operators.rows import earlier_snapshots
from trastienda.sources.feeds import parse_feed, read_records_with_id
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import TIMESTAMP_TYPE, texts
from trastienda.sources.scratch import broadcast_if_small, new_scratch_path
from trastienda.sources.tables import KeyedTable

log = logging.getLogger(__name__)

# Columns compared for change detection.
TRACKED_COLUMNS = ("title", "body_html", "updated_at")
# Columns set on insert and never updated.
INSERT_ONLY_COLUMNS = ("created_at", "tags")
HTML_COLUMNS = ("body_html", "summary_html")
TIME_COLUMNS = ("created_at", "updated_at", "published_at")

POST_SCHEMA = {
    "id": "bigint",
    **texts(
        "title", "body_html", "body_text", "summary_html", "summary_text", "author"
    ),
    **dict.fromkeys(TIME_COLUMNS, TIMESTAMP_TYPE),
    **texts("tags", "handle", "blog_title", "blog_handle"),
}


def get_post_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = {
        **POST_SCHEMA,
        "pulled_at": TIMESTAMP_TYPE,
        "title_embedding": "array<float>",
    }
    return KeyedTable(spark, f"{root}/dim/posts", schema, ["id"])


def read_blog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "api_records").filter(
        F.col("feed").isin("blogs", "posts")
    )


def _deduplicate_per_pull(records: DataFrame) -> DataFrame:
    return latest_by(records, ["id", "pulled_at"], ["record_id"])


def posts_with_blogs(records: DataFrame) -> DataFrame:
    """Return one row per post and pull, with the blog title and handle. Posts with no matching blog are `skipped`.

    Timestamps are parsed so that format differences are not detected as changes. HTML columns are
    replaced with fingerprints before any shuffle.
    """
    blogs = _deduplicate_per_pull(
        read_records_with_id(records, "blogs")
    ).withColumnsRenamed(
        {
            "id": "blog_id",
            "title": "blog_title",
            "handle": "blog_handle",
            "record_id": "blog_record",
        }
    )
    posts = read_records_with_id(records, "posts").withColumns(
        {name: text_fingerprint(name) for name in HTML_COLUMNS}
    )
    posts = join_skewed(_deduplicate_per_pull(posts), blogs, ["blog_id", "pulled_at"])
    parsed_timestamps = {name: parse_timestamp(name) for name in TIME_COLUMNS}
    return posts.withColumns(
        {**parsed_timestamps, "skipped": F.col("blog_record").isNull()}
    ).drop("blog_record")


def _with_html(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Restore the posts' HTML columns from their source records, parsing only the matching records."""
    post_metadata = broadcast_if_small(posts.drop(*HTML_COLUMNS))
    matched_records = parse_feed(
        records.select("record_id", "feed", "payload").join(post_metadata, "record_id"),
        "posts",
    )
    return matched_records.select(
        *post_metadata.columns,
        *(field("document", name, "string").alias(name) for name in HTML_COLUMNS),
    )


def sync_posts(
    table: KeyedTable,
    records: DataFrame,
    make_encoder: EncoderFactory = hashing_encoder,
    skip_latest: bool = False,
) -> SyncCounts:
    """Upsert one or more pulls into the post table, extracting text and embeddings only for the rows written.

    A late-arriving record may update a post whose HTML came from another pull, so `records` should include those pulls.
    """
    pulls = earlier_snapshots(records, "pulled_at") if skip_latest else records
    counts = sync_table(
        table,
        PullSource(
            pulls,
            posts_with_blogs,
            HTML_COLUMNS,
            partial(_with_html, records=records),
            ["record_id"],
        ),
        TRACKED_COLUMNS,
        INSERT_ONLY_COLUMNS,
        enrich=lambda df: embed_column(
            with_article_text(df), "title", "title_embedding", make_encoder
        ),
        enriched=["body_text", "summary_text", "title_embedding"],
    )
    log.info("post sync: %d new, %d changed", *counts)
    return counts


def blog_sync(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    make_encoder: EncoderFactory = hashing_encoder,
) -> DataFrame:
    """Upsert new and changed posts into the post table, computing embeddings only for those rows.

    Earlier pulls are backfilled in one batch. The latest pull is then applied separately and logs its own counts.
    """
    table = get_post_table(spark, root or new_scratch_path(spark))
    records = read_blog_records(spark, data_dir)
    for skip_latest in (True, False):
        sync_posts(table, records, make_encoder, skip_latest)
    return table.read().select(*POST_SCHEMA)
