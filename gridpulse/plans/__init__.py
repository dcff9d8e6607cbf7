"""Runnable jobs: read the warehouse tables, apply the operators, write results."""
