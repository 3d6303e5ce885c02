"""Structured Streaming jobs over the provider record feed."""
