"""Batch entry points that take input and output paths, run a job and write its results."""
