"""Open orders and expired quotes."""
