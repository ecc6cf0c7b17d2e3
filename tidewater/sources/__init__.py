"""Readers of raw tables, extract files and landing lines, and the versioned layer store."""
