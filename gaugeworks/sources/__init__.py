"""Data sources: input tables, API response bodies, CSV files and the public APIs."""
