"""Warehouse jobs: cleaning, star schema, marts, reports and rebuilds."""
