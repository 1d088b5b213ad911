"""Batch jobs that load, rebuild and publish warehouse tables."""
