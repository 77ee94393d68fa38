"""Multi-level bill-of-materials (BOM) explosion, levels and cycle detection."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.graphs import all_paths, paths_to_sinks
from trastienda.operators.keyed import join_skewed
from trastienda.operators.rows import union_by_name
from trastienda.sources.exports import write_csv
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)


class BomExplosion(NamedTuple):
    """`materials` has one row per product and reachable raw material, with the quantity per unit and min/max depth.

    `circular` lists the products that reach a cycle, which are excluded from `materials`.
    """

    materials: DataFrame
    circular: DataFrame


def component_edges(bom: DataFrame) -> DataFrame:
    """Return one `source, target, weight` edge per product and component, summing the positive quantities."""
    valid_rows = bom.filter(F.col("quantity") > 0).dropna(
        subset=["manufactured_product_id", "component_product_id"]
    )
    edge_key = F.col("manufactured_product_id").alias("source"), F.col(
        "component_product_id"
    ).alias("target")
    return valid_rows.groupBy(*edge_key).agg(F.sum("quantity").alias("weight"))


def read_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the component edges. `finished` flags edges whose target is a raw material (a leaf with no components)."""
    edges = component_edges(read_raw(spark, data_dir, "bom_edges"))
    assemblies = edges.select(
        F.col("source").alias("target"), F.lit(False).alias("finished")
    ).distinct()
    return join_skewed(edges, assemblies, "target").fillna(True, "finished")


def explode_bom(bom: DataFrame) -> BomExplosion:
    paths, circular = paths_to_sinks(bom)
    materials = paths.select("source", "target", "weight", "shortest", "longest")
    return BomExplosion(
        materials.toDF(
            "product_id", "material_id", "quantity", "min_depth", "max_depth"
        ),
        circular.toDF("product_id"),
    )


def compute_bom_levels(bom: DataFrame) -> DataFrame:
    """Compute `bom_level`, the length of each product's longest path to a raw material, or null if `circular`."""
    # Only path length matters here, so collapse all raw materials into a single sink.
    paths, circular = paths_to_sinks(
        bom.withColumn("target", F.when(~F.col("finished"), F.col("target")))
    )
    levels = (
        paths.select("source", "longest")
        .union(bom.filter("finished").select("target", F.lit(0)))
        .distinct()
    )
    levels = union_by_name(levels, circular).toDF("product_id", "bom_level")
    return levels.withColumn("circular", F.col("bom_level").isNull())


def bom_explosion(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Explode each product through all BOM levels into raw material quantities per unit.

    Products that depend on a circular BOM have undefined quantities. They are excluded and listed in a CSV export.
    """
    materials, circular = explode_bom(read_bom(spark, data_dir))
    path = f"{root or new_scratch_path(spark)}/current/circular_products"
    if not write_csv(circular, path).isEmpty():
        log.warning(
            "the products in %s reach a circular bill of materials and are left out",
            path,
        )
    return materials


def bom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's BOM level and where-used count, and flag products that are part of a cycle.

    The count requires the transitive closure of the BOM. Edges to raw materials are excluded from the
    iteration because they make up most of the graph and contain the hot keys: materials used by nearly every product.
    """
    bom = materialize(read_bom(spark, data_dir))
    leaf_edges = bom.filter("finished").select(
        F.col("source").alias("target"), F.col("target").alias("product_id")
    )
    assembly_paths = all_paths(bom.filter(~F.col("finished")).drop("finished"))
    is_cycle = F.col("source") == F.col("target")
    # A product's deepest subassembly contains only raw materials, which add one more level.
    product_levels = assembly_paths.select("source", is_cycle, F.col("longest") + 1)
    product_levels = product_levels.union(bom.select("source", F.lit(False), F.lit(1)))
    assembly_usage = assembly_paths.filter(~is_cycle).select(
        F.col("target").alias("product_id")
    )
    material_usage = (
        assembly_paths.join(leaf_edges, "target")
        .select("source", "product_id")
        .union(leaf_edges)
        .distinct()
    )
    usage = union_by_name(assembly_usage, material_usage).withColumns(
        {"use": F.lit(1), "on_cycle": F.lit(False), "level": F.lit(0)}
    )
    return (
        union_by_name(product_levels.toDF("product_id", "on_cycle", "level"), usage)
        .groupBy("product_id")
        .agg(
            F.bool_or("on_cycle").alias("on_cycle"),
            F.when(F.bool_and(F.col("level").isNotNull()), F.max("level")).alias(
                "bom_level"
            ),
            F.count("use").alias("used_in"),
        )
    )
