"""Batch jobs: read input, apply operators and publish the result."""
