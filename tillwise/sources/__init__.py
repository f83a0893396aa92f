"""Readers for the retail source tables and raw CSV exports."""
