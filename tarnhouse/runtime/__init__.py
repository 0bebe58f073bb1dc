"""Runtime utilities shared by all jobs: Spark sessions, file system access and scratch storage."""
