"""Reading source tables and seed files, and writing published and intermediate tables."""
