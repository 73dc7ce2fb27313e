"""Readers for the input tables and export files."""
