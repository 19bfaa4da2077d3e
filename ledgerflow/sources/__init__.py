"""Typed readers for the switch's raw inputs and stored tables, and writers."""
