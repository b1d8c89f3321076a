"""Accessories: items that are required or commonly ordered with another item."""
