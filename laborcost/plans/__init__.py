"""Whole jobs and named queries over an input folder."""
