"""Rule-based interest labels for purchased products, such as soap or candle making."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.text import fold_text
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import broadcast_if_small


class InterestRule(NamedTuple):
    """A rule that assigns `label` if the category contains any of `categories` or the name matches any of `names`.

    Category matching is case- and accent-sensitive. `names` are regular expressions, searched in the
    lowercased product name with accents removed.
    """

    label: str
    categories: Sequence[str] = ()
    names: Sequence[str] = ()


# The shop's interest labels, each with its category keywords and product name patterns.
INTEREST_RULES = (
    InterestRule("Shampoo", ["TENSIOACTIVOS"], ["prensa"]),
    InterestRule("Jabones", ["JABÓN SÓLIDO"], [r"base\s*(de\s*)?jabon"]),
    InterestRule("Velas", ["VELA"], ["soya"]),
    InterestRule("Aceites", ["ACEITES NATURALES"]),
    InterestRule("Aromaterapia", ["ACEITES ESENCIALES"], ["aceite esencial"]),
    InterestRule("Cremas", ["CREMAS"], ["nova", "no ionica"]),
    InterestRule("Exfoliantes", ["EXFOLIANTES"]),
    InterestRule(
        "Productos Terminados",
        ["AGUA PARA ROPA", "BOMBAS EFERVECENTES", "SALES DE BAÑO", "JABONES", "LIPS"],
    ),
    InterestRule("Labiales", ["SABORES AROMÁTICOS"]),
    InterestRule("Home Spray", names=["spray", "atomizador"]),
    InterestRule("Bombas Efervecentes", names=["acido citrico", "bicarbonato"]),
    InterestRule("Sales", names=["sal mineral", "sal epsom"]),
)
MAX_INTERESTS = 63
PRODUCT_COLUMNS = ("product_name", "category_name")


def with_interest_mask(
    products: DataFrame, interests: Sequence[InterestRule] = INTEREST_RULES
) -> DataFrame:
    """Add `interest_mask`, a bitmask with one bit set for each rule that the product's name or category matches.

    Masks can then be aggregated with `bit_or`, which uses constant memory regardless of group size.
    """
    if len(interests) > MAX_INTERESTS:
        raise ValueError(f"a mask holds at most {MAX_INTERESTS} interests")

    def matches_rule(rule: InterestRule) -> Column:
        conditions = [
            F.col("category_name").contains(category) for category in rule.categories
        ]
        if rule.names:
            conditions.append(F.col("folded_name").rlike("(?U)" + "|".join(rule.names)))
        return reduce(operator.or_, conditions, F.lit(False))

    bits = (
        F.when(matches_rule(rule), 1 << bit).otherwise(0)
        for bit, rule in enumerate(interests)
    )
    normalized = products.withColumn("folded_name", fold_text("product_name"))
    return normalized.withColumn(
        "interest_mask", sum(bits, F.lit(0).cast("bigint"))
    ).drop("folded_name")


def label_cart_lines(carts: DataFrame, interests: Sequence[InterestRule]) -> DataFrame:
    """Add `interest_mask` to cart lines, evaluating the rules once per distinct product rather than per line."""
    if not interests:
        return carts.withColumn("interest_mask", F.lit(0))
    # A struct join key is null-safe, so products with a null name or category still match.
    join_key = F.struct(*PRODUCT_COLUMNS).alias("product")
    masks = with_interest_mask(
        carts.select(*PRODUCT_COLUMNS).distinct(), interests
    ).select(join_key, "interest_mask")
    return (
        carts.select("*", join_key)
        .join(broadcast_if_small(masks), "product")
        .drop("product")
    )


def decode_interest_mask(interests: Sequence[InterestRule] = INTEREST_RULES) -> Column:
    """Decode `interest_mask` into a sorted array of distinct labels."""
    mask = F.col("interest_mask")
    labels = (
        F.when(mask.bitwiseAND(1 << bit) != 0, rule.label)
        for bit, rule in enumerate(interests)
    )
    return F.sort_array(F.array_distinct(F.array_compact(F.array(*labels))))


def purchase_labels(
    spark: SparkSession,
    data_dir: str,
    interests: Sequence[InterestRule] = INTEREST_RULES,
) -> DataFrame:
    """Label each purchased product with the interests that match its name or category."""
    products = (
        read_raw(spark, data_dir, "shop_carts")
        .groupBy(*PRODUCT_COLUMNS)
        .agg(F.count("*").alias("line_count"))
    )
    labelled = with_interest_mask(products, interests)
    return labelled.select(
        *PRODUCT_COLUMNS, decode_interest_mask(interests).alias("labels"), "line_count"
    )
