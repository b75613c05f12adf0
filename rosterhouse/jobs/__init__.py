"""Batch jobs that run the plans and publish the results to caller-specified locations."""
