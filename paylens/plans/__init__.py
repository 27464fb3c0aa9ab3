"""Batch jobs that connect operators to their inputs and stored outputs. Every job is safe to rerun."""
