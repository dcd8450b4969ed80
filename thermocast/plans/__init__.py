"""End-to-end jobs: factor models, forecasts and the per-folder job functions."""
