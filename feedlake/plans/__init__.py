"""Idempotent batch jobs that connect operators to storage."""
