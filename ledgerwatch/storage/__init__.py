"""Storage for job results: warehouse tables, JSON exports and scratch space."""
