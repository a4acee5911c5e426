"""Reusable DataFrame transformations, parameterized by column name and free of business logic."""
