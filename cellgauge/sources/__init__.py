"""Readers and writers: CSV logs, the record stream, the hourly lake and stored tables."""
