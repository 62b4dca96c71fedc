"""Operators on tables: layout, loads, audits, quality checks, sketches, graphs."""
