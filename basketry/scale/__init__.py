"""Joins, windows and materialization for skewed data, where one key may hold a third of all rows."""
