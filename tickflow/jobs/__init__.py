"""Batch job entry points. Each takes table paths and is safe to rerun."""
