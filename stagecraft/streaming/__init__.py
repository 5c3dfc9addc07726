"""Structured Streaming versions of the file jobs, with checkpointed, exactly-once sinks."""
