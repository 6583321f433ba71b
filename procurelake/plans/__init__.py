"""Warehouse builders, reports and analytic jobs."""
