"""Readers and writers for tables with explicit schemas, CSV, JSON, stored HTML pages and versioned tables."""
