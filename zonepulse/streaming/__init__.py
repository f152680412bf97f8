"""Streaming pipelines: per-batch demand, keyed table upserts and console reports."""
