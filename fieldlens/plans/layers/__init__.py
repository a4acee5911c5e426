"""Refresh jobs for the raw layer, the curated star schema and the application tables."""

from fieldlens.plans.layers.dashboard import refresh_dashboard
from fieldlens.plans.layers.refresh import load_raw_layer, refresh_all_layers

__all__ = ["load_raw_layer", "refresh_all_layers", "refresh_dashboard"]
