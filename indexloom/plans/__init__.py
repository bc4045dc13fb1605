"""Idempotent jobs that read sources, apply operators and write results."""
