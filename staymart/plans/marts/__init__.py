"""Marts: the facts and dimensions that analysts query, built from staging views."""
