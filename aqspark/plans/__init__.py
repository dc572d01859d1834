"""Whole jobs (Bronze -> Silver -> Gold, landed JSON, dashboard) and named queries."""
