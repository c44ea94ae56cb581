"""Readers of the raw inputs and the parsing steps that turn them into rows."""
