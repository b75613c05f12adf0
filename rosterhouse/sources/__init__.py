"""Readers and writers for the landed input data and all stores managed by the jobs."""
