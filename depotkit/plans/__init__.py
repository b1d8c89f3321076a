"""Distributed execution strategies that tolerate data skew."""
