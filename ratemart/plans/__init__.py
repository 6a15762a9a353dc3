"""Batch jobs that load the warehouse and keep its tables up to date."""
