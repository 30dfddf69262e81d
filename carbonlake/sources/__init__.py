"""Readers for the landing tables and the saved service responses."""
