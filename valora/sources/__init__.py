"""Readers for the desk's inputs: stored line tables and raw arriving files."""
