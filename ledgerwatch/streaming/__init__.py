"""Structured Streaming versions of the jobs, with their own progress records."""
