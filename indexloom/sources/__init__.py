"""Readers and writers for input tables, per-series CSV directories, stored tables and databases."""
