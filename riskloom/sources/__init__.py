"""Readers for tables, uploaded files and scoring requests, and the table store for job outputs."""
