"""Runtime utilities for all jobs: small DataFrames, shared scratch space, files and threads."""
