"""Business jobs: each reads raw tables from a source folder and returns its result."""
