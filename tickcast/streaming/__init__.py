"""Structured Streaming jobs: continuous decoding and enrichment with checkpointed state."""
