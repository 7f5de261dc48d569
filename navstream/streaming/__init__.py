"""Checkpointed Structured Streaming jobs: live sessions, the topic-to-raw bridge, running counts and late events."""
