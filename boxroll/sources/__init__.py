"""Readers and writers of readings and summary tables."""
