"""Structured Streaming jobs. Each writes exactly once and resumes from its checkpoint."""
