"""Stored tables that support incremental updates without a full rebuild."""
