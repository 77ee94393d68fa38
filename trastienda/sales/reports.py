"""Revenue and demand reports over the sales of both ERPs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.catalog.products import deduplicate_products_by_code
from trastienda.functions.dates import iso_year, month_start, week_start
from trastienda.functions.expressions import first_match, literal, sum_or_zero
from trastienda.functions.literals import relation_label
from trastienda.functions.money import line_amount, money_total, parse_price
from trastienda.operators.keyed import aggregate_skewed_join, join_skewed, top_n_per_key
from trastienda.operators.rows import union_by_name
from trastienda.operators.running import running_totals
from trastienda.sales.lines import (
    filter_dated_sales,
    read_erp_sales,
    read_sku_sales,
    sales_channel,
)
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import materialize, materialize_with_aggregates

# ABC thresholds: a SKU gets the first class whose percentage exceeds the revenue share of all higher-ranked SKUs.
REVENUE_CLASSES = (("A", 80), ("B", 95))
DEFAULT_REVENUE_CLASS = "C"


def channel_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by month and channel, counting each invoice's totals once rather than once per line."""
    header_cols = [
        "salesinvoiceid",
        "issueddate",
        "sales_channel",
        "totals_net",
        "totals_vat",
        "total_total",
    ]
    legacy = read_raw(spark, data_dir, "legacy_lines").withColumn(
        "sales_channel", sales_channel()
    )
    doc_numbers = read_raw(spark, data_dir, "erp_order_lines").select(
        F.col("sale_order").alias("docnumber")
    )
    current = join_skewed(
        read_raw(spark, data_dir, "erp_orders"),
        doc_numbers.distinct(),
        "docnumber",
        "left_semi",
    )
    invoices = filter_dated_sales(
        union_by_name(
            legacy.select(*header_cols).distinct(), current.select(*header_cols)
        )
    )
    return invoices.groupBy(month_start("day").alias("month"), "sales_channel").agg(
        F.count("*").alias("invoices"),
        money_total("totals_net").alias("net"),
        money_total("totals_vat").alias("vat"),
        money_total("total_total").alias("total"),
    )


def sku_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each year's SKUs as A, B or C by their cumulative share of revenue."""
    revenue = (
        read_sku_sales(spark, data_dir)
        .groupBy(F.year("day").alias("year"), "sku")
        .agg(money_total(line_amount("quantity", "unit_price")).alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    ranked = running_totals(
        revenue, [F.desc("revenue"), "sku"], partition_by=["year"], sums=["revenue"]
    )
    preceding_total = F.col("revenue_before")
    year_total = F.col("revenue_overall")
    class_rules = [
        (preceding_total * 100 < year_total * percent, name)
        for name, percent in REVENUE_CLASSES
    ]
    return ranked.select(
        "year",
        "sku",
        "revenue",
        F.col("position").alias("revenue_rank"),
        (
            (preceding_total + F.col("revenue")).cast("double")
            / year_total.cast("double")
        ).alias("cumulative_share"),
        first_match(class_rules, DEFAULT_REVENUE_CLASS).alias("revenue_class"),
    )


def category_best_sellers(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """List the best-selling SKUs per month and product category, with their share of the category's units."""
    monthly_units = (
        read_sku_sales(spark, data_dir)
        .groupBy(month_start("day").alias("month"), "sku")
        .agg(F.sum("quantity").alias("units"))
        .filter(F.col("units") > 0)
    )
    categories = deduplicate_products_by_code(
        read_raw(spark, data_dir, "erp_products")
    ).select(F.col("code").alias("sku"), relation_label("categ_id").alias("category"))
    # Wrap the join key in a struct so that rows with a null category still match.
    categorized_units = materialize(
        monthly_units.join(categories, "sku", "left").select(
            F.struct("month", "category").alias("shelf"), "sku", "units"
        )
    )
    totals = categorized_units.groupBy("shelf").agg(F.sum("units").alias("shelf_units"))
    top_skus = top_n_per_key(
        categorized_units, ["shelf"], [F.desc("units"), "sku"], top_n, "sales_rank"
    )
    share = F.col("units") / F.col("shelf_units")
    return top_skus.join(totals, "shelf").select(
        "shelf.*", "sales_rank", "sku", "units", share.alias("category_share")
    )


def weekly_units(sales: DataFrame) -> DataFrame:
    """Sum units, including returns, per SKU and week starting on Monday. Weeks without sales are omitted."""
    grouped = sales.groupBy("sku", week_start("day").alias("week_start"))
    return grouped.agg(sum_or_zero("quantity").alias("units"))


def sku_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each SKU's weekly units, with a four-week moving average and the units sold 52 weeks earlier."""
    # Range frames are measured in days, so weeks without sales count as 0 with no gap filling.
    sku_window = Window.partitionBy("sku").orderBy(F.unix_date("week_start"))
    units_year_ago = F.sum("units").over(sku_window.rangeBetween(-364, -364))
    return weekly_units(read_sku_sales(spark, data_dir)).select(
        "sku",
        "week_start",
        iso_year("week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "units",
        (F.sum("units").over(sku_window.rangeBetween(-21, 0)) / 4).alias("avg_4_weeks"),
        F.coalesce(units_year_ago, F.lit(0.0)).alias("units_year_ago"),
    )


def list_price_periods(variants: DataFrame) -> DataFrame:
    """Build each SKU's `list_price` history, from `valid_from` (inclusive) to `valid_to` (exclusive, null if current).

    The daily price is the lowest positive price in that day's latest pull with such a price for the SKU.
    """
    prices = variants.select(
        F.col("variant_sku").alias("sku"),
        "pulled_at",
        parse_price("variant_price").alias("price"),
    ).filter(F.col("sku").isNotNull() & (F.col("price") > 0))
    daily_prices = prices.groupBy(
        "sku", F.col("pulled_at").cast("date").alias("valid_from")
    ).agg(F.max_by("price", F.struct("pulled_at", -F.col("price"))).alias("list_price"))
    sku_window = Window.partitionBy("sku").orderBy("valid_from")
    flagged = daily_prices.withColumn(
        "repeats", F.col("list_price").eqNullSafe(F.lag("list_price").over(sku_window))
    )
    price_changes = flagged.filter(~F.col("repeats")).drop("repeats")
    return price_changes.withColumn("valid_to", F.lead("valid_from").over(sku_window))


def discount_to_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each SKU's monthly discount against the storefront list price as of the sale date."""
    periods, price_stats = materialize_with_aggregates(
        list_price_periods(read_raw(spark, data_dir, "store_variants")),
        since=F.min("valid_from"),
    )
    day = F.col("day")
    quantity = F.col("items_quantity")
    price = F.col("items_unitprice")
    sales = read_erp_sales(spark, data_dir).filter(
        (day >= literal(price_stats["since"])) & (quantity > 0) & price.isNotNull()
    )
    in_period = (day >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (day < F.col("valid_to"))
    )
    priced_sales = sales.join(
        periods, (F.col("items_product_sku") == F.col("sku")) & in_period
    )
    list_value = F.sum(quantity * F.col("list_price"))
    sold_value = F.sum(quantity * price)
    return aggregate_skewed_join(
        priced_sales,
        [month_start(day).alias("month"), "sku"],
        F.sum(quantity).alias("units"),
        list_value.alias("list_value"),
        sold_value.alias("sold_value"),
        F.try_divide(sold_value, list_value).alias("price_ratio"),
        F.count_if(price < F.col("list_price")).alias("discounted_lines"),
    )
