"""Batch jobs that write to a warehouse. All are idempotent and safe to rerun after an interruption."""
