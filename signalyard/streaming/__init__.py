"""Structured Streaming forms of ingest, quota, consumption, log statistics, sync and log files."""
