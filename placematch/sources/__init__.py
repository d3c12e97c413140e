"""Readers for the input tables, landed JSON responses and bulk CSV exports."""
