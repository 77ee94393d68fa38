"""Flattening of schemaless JSON objects into leaf values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.rows import union_by_name
from trastienda.sources.scratch import materialize_with_aggregates

_FIELDS_TYPE = "map<string,variant>"


def explode_leaves(df: DataFrame) -> DataFrame:
    """Explode the variant object in `value` into one row per non-null leaf, with its dot-separated `path`.

    Each iteration flattens one level of nesting, with no depth limit. Arrays and strings are treated as leaves.
    """
    passthrough_cols = [name for name in df.columns if name != "value"]
    pending = df.withColumn("path", F.lit(None).cast("string"))
    leaves_by_level = []
    while True:
        entries = pending.select(
            *passthrough_cols,
            "path",
            F.explode(F.col("value").cast(_FIELDS_TYPE)).alias("name", "value")
        )
        entries = entries.filter(~F.is_variant_null("value")).withColumns(
            {
                "path": F.concat_ws(".", "path", "name"),
                "is_object": F.col("value").try_cast(_FIELDS_TYPE).isNotNull(),
            }
        )
        level, stats = materialize_with_aggregates(
            entries.drop("name"), objects=F.count_if("is_object")
        )
        leaves_by_level.append(level.filter(~F.col("is_object")).drop("is_object"))
        if not stats["objects"]:
            return union_by_name(*leaves_by_level)
        pending = level.filter("is_object")
