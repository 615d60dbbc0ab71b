"""Declared schemas, raw table readers and partition listing."""
