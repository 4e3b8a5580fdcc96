"""Reusable DataFrame operators: ranking, deduplication, merging, checks, graphs and sketches."""
