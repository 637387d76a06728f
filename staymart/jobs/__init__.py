"""Scheduler entry points. Each job ingests landed data, rebuilds and tests its marts, and updates history tables."""
