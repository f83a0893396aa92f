"""Batch jobs that compose operators and write their outputs and reports to a folder."""
