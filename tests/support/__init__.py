"""Shared test helpers for comparing rows and building synthetic input data."""
