"""Readers for the source tables and raw workbook deliveries."""
