"""A short-term-rental data warehouse on Spark that builds tested marts and history tables from landed API pages."""
