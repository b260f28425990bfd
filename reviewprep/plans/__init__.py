"""Whole jobs (merge, transform, load, reports) and the named queries over a folder of tables."""
