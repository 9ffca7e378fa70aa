"""Readers for tables and delimited files, and persistence for results and models."""
