"""Incremental and streaming loads that keep the latest version of each record."""
