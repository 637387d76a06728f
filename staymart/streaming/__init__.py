"""Structured Streaming jobs that keep warehouse tables up to date as files land.

Late and out-of-order rows are always accepted: results depend on load time and row ID, not on arrival order.
"""
