"""Readers and writers: raw event exports, JSONL split folders, CSV report folders."""
