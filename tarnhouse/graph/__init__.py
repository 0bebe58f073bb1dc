"""Graph algorithms. Each iteration is materialized to the shared scratch directory to truncate lineage."""
