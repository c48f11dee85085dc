"""Batch jobs. Each takes source tables and an output folder, and is safe to rerun after an interruption."""
