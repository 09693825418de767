"""Reusable DataFrame transformations used to build the views, reports and models."""
