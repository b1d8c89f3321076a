"""Detect, report and merge duplicate customer accounts."""
