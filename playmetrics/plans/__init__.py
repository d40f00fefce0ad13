"""Composite jobs: daily run, backfills, and the catalogue of named queries."""
