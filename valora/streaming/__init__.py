"""Structured Streaming jobs: files arrive in a folder and each micro-batch is
merged into the store with the same idempotent operators as the batch jobs."""
