"""Operational jobs: snapshot loading, validation and scheduled maintenance."""
