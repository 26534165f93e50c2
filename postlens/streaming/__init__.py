"""Structured Streaming jobs; each resumes from the checkpoint in its own folder."""
