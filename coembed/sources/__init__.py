"""Readers for input tables and text files, and storage for tables that are updated over time."""
