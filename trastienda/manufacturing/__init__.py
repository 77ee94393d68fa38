"""Bill of materials (BOM) processing: product structure, inventory analysis and purchase planning."""

from trastienda.manufacturing.dimension import bom_dimension
from trastienda.manufacturing.planning import (
    buildable_units,
    material_days_of_cover,
    material_requirements,
    replenishment_plan,
    shortage_impact,
)
from trastienda.manufacturing.structure import bom_explosion, bom_levels

__all__ = [
    "bom_dimension",
    "bom_explosion",
    "bom_levels",
    "buildable_units",
    "material_days_of_cover",
    "material_requirements",
    "replenishment_plan",
    "shortage_impact",
]
