"""Structured Streaming jobs that keep ticket tables and counts current."""
