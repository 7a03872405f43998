"""Batch jobs. Each reads from and writes to a warehouse, and is safe to rerun after an interruption."""
