"""Warehouse jobs: loads, merges, metric refreshes, audits and queries."""
