"""Pipelines that orchestrate jobs across business domains."""

from trastienda.plans.nightly import nightly_refresh, run_nightly

__all__ = ["nightly_refresh", "run_nightly"]
