"""Analyses, conformed tables, quality checks and the report job."""
