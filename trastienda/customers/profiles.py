"""The marketing profile dimension, campaign audiences and customer identity resolution."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.customers.interests import INTEREST_RULES, decode_interest_mask
from trastienda.customers.purchases import (
    INTERNAL_EMAIL,
    summarize_customers,
    read_purchases,
)
from trastienda.functions.documents import field, get_string_field
from trastienda.functions.expressions import with_pushdown_barrier
from trastienda.functions.literals import parse_dict_literal
from trastienda.functions.nested import get_nested_value
from trastienda.functions.text import normalize_email, normalize_phone
from trastienda.operators.graphs import connected_components
from trastienda.operators.keyed import latest_by, join_skewed
from trastienda.sources.exports import write_csv
from trastienda.sources.feeds import (
    FEED_SCHEMAS,
    INGESTION_ORDER,
    read_latest_records_with_audit,
    parse_feed,
)
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import (
    materialize,
    materialize_with_aggregates,
    new_scratch_path,
)

log = logging.getLogger(__name__)

CONTACT_FIELDS = ("email", "phone_number")


def parse_profile_contact(document: Column | str) -> Column:
    """Parse `email` and `phone_number` from a profile's attributes, either a JSON object or a dict literal.

    Return a null struct if the attributes are missing, or are neither an object nor a complete dict literal.
    """
    is_object = field(document, "attributes", "struct<email:variant>").isNotNull()
    from_object = F.struct(
        *(
            get_string_field(field(document, "attributes"), name).alias(name)
            for name in CONTACT_FIELDS
        )
    )
    return F.when(is_object, from_object).otherwise(
        parse_dict_literal(get_string_field(document, "attributes"), CONTACT_FIELDS)
    )


def get_latest_contacts(records: DataFrame) -> DataFrame:
    """Return the normalized `email` and `phone` from the latest record for each `profile_id`."""
    profiles = parse_feed(records, "profiles").withColumn(
        "profile_id", field("document", "id", "string")
    )
    contacts = with_pushdown_barrier(
        profiles.filter(F.col("profile_id").isNotNull()),
        "contact",
        parse_profile_contact("document"),
    )
    return latest_by(contacts, ["profile_id"], INGESTION_ORDER).select(
        "profile_id",
        normalize_email("contact.email").alias("email"),
        normalize_phone("contact.phone_number").alias("phone"),
    )


def profile_dimension(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the marketing profile dimension, extracting each profile's email from its attributes."""
    records = read_raw(spark, data_dir, "api_records")
    profiles, stats = materialize_with_aggregates(
        read_latest_records_with_audit(
            records, "profiles", parse_profile_contact("document").alias("contact")
        ),
        unreadable=F.count_if(F.col("contact").isNull()),
    )
    if stats["unreadable"]:
        log.warning(
            "%d profiles have no readable attributes and get no email",
            stats["unreadable"],
        )
    dimension = profiles.select(
        get_nested_value("contact", "email").alias("email"), *FEED_SCHEMAS["profiles"]
    )
    return write_csv(dimension, f"{root or new_scratch_path(spark)}/dim/profiles")


def campaign_audience(
    spark: SparkSession, data_dir: str, excluded_email: str = INTERNAL_EMAIL
) -> DataFrame:
    """Join profiles to shop customers on email, for targeting by purchase history and interest."""
    buyers = (
        summarize_customers(
            read_purchases(spark, data_dir, excluded_email, INTEREST_RULES)
        )
        .groupBy(normalize_email("email").alias("email"))
        .agg(
            F.count("*").alias("accounts"),
            F.sum("num_orders").alias("num_orders"),
            F.max("last_order_at").alias("last_order_at"),
            F.bit_or("interest_mask").alias("interest_mask"),
        )
    )
    audience = join_skewed(
        get_latest_contacts(read_raw(spark, data_dir, "api_records")),
        buyers,
        "email",
        "inner",
    )
    return audience.select(
        "profile_id",
        "email",
        "accounts",
        "num_orders",
        "last_order_at",
        decode_interest_mask().alias("labels"),
    )


def group_by_shared_phones(contacts: DataFrame) -> DataFrame:
    """Group the emails in `contacts(email, phone)` into connected components by shared phone number.

    Return each email with its component's minimum email (`group_email`) and size (`group_size`).
    Each email is linked only to the minimum email for each of its phones, so a widely shared phone
    adds a linear rather than quadratic number of edges.
    """
    contacts = materialize(contacts.filter(F.col("email").isNotNull()).distinct())
    with_phone = contacts.dropna()
    phone_stats = with_phone.groupBy("phone").agg(
        F.min("email").alias("right"), F.count("*").alias("emails")
    )
    edges = join_skewed(
        with_phone, phone_stats.filter(F.col("emails") > 1), "phone", "inner"
    )
    components = materialize(
        connected_components(edges.select(F.col("email").alias("left"), "right"))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_email"), F.count("*").alias("group_size")
    )
    linked_emails = join_skewed(
        components, groups, "component", "inner"
    ).withColumnRenamed("node", "email")
    return (
        contacts.select("email")
        .distinct()
        .join(linked_emails, "email", "left")
        .select(
            "email",
            F.coalesce("group_email", "email").alias("group_email"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve emails from orders and profiles to a person or household, using shared phone numbers."""
    order_contacts = read_raw(spark, data_dir, "store_orders").select(
        normalize_email("customer.email").alias("email"),
        normalize_phone("customer.phone").alias("phone"),
    )
    profile_contacts = get_latest_contacts(
        read_raw(spark, data_dir, "api_records")
    ).drop("profile_id")
    return group_by_shared_phones(order_contacts.unionByName(profile_contacts))
