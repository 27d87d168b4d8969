"""Batch jobs that modify the warehouse: loads, end-to-end runs, repairs and exports."""
