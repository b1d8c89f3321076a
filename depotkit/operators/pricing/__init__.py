"""Supplier costs and customer-specific pricing."""
