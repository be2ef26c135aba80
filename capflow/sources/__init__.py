"""Readers and writers: project tables, CSV telemetry, document exports, listings, table store."""
