"""Incremental staging of extract files that keep arriving in a folder."""
