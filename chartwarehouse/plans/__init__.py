"""Batch jobs: each chains operators and writes warehouse tables in layer order."""
