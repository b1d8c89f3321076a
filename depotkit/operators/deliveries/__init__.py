"""Delivery truck manifests."""
