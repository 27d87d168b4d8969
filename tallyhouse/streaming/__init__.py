"""Structured Streaming jobs that publish one release per micro-batch, exactly once."""
