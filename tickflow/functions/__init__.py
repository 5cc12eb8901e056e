"""Column functions for exact arithmetic, UTC timestamps, strict JSON parsing and signal labels."""
