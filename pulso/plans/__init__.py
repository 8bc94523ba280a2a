"""Composed jobs: curation, refreshes and the runnable queries."""
