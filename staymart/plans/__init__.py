"""Warehouse models as DataFrame plans: staging views, marts, history tables, reports and analyses."""
