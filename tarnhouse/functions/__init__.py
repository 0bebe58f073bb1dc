"""Column expressions for batch and streaming queries. All except name normalization run in the JVM."""
