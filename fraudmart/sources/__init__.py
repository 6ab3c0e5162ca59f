"""Readers of the input tables, of raw feed files, and the batch manifest."""
