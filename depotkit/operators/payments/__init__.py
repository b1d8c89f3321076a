"""Checks issued to vendors and cash received from customers."""
