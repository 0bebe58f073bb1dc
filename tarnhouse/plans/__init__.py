"""Batch jobs and workflows that connect sources to operators and publish the results."""
