"""Composed jobs: raw to processed, multi-year, incremental refresh, the whole lake run."""
