"""Relational building blocks; each takes and returns DataFrames and runs nothing itself."""
