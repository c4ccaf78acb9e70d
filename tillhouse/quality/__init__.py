"""Data quality reports: what was delivered, what was loaded, and which rows were dropped and why."""
