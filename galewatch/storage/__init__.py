"""Storage for job results: restart-safe tables, the run log and the model store."""
