"""Reusable DataFrame operators: first-wins dedup, dense ids, insert-if-absent."""
