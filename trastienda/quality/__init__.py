"""Data quality checks: landing validation, schema drift, load completeness and cross-system consistency."""

from trastienda.quality.coverage import load_high_water_marks, sku_coverage_audit
from trastienda.quality.drift import payload_field_drift
from trastienda.quality.landing import landing_validation

__all__ = [
    "landing_validation",
    "load_high_water_marks",
    "payload_field_drift",
    "sku_coverage_audit",
]
