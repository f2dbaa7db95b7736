"""End-to-end jobs: each reads the raw tables from a folder and returns or writes its result."""
