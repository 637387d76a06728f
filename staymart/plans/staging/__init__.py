"""Staging views that rename and cast raw columns. Unless noted otherwise, each expects one current row per key."""
