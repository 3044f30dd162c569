"""Data I/O: explicit schemas, input folders, stored tables and scratch space."""
