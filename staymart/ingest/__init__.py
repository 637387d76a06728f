"""Ingest landed API response pages into merged raw tables.

Fetching happens upstream. A fetcher writes one ``api_pages`` row per attempt to fetch a page, and
all pages with the same ``loaded_at`` form a *load*.
"""
