"""Structured Streaming versions of jobs whose input arrives continuously."""
