"""Readers for every input format, and their mappings to the common message schema."""
