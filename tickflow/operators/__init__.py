"""DataFrame-to-DataFrame analytics, shared by the batch and streaming jobs."""
