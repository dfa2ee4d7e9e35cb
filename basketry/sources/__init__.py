"""Readers and writers: input tables, CSV files, stored results and scratch space."""
