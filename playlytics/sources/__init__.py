"""Readers for the play feeds and lookup loads, and the report CSV sink."""
