"""Readers and writers for the three data sets."""
