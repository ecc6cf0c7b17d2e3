"""Warehouse jobs and the reports built on them."""
