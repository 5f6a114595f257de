"""Readers, writers and shared storage for intermediate data and job outputs."""
