"""The results store: dimension tables, validation of landed results, and the run table."""
