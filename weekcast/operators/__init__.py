"""Reusable ``DataFrame -> DataFrame`` transformations."""
