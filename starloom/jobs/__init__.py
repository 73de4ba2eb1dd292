"""Batch jobs that write to the warehouse. All jobs are safe to rerun."""
