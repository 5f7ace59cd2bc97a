"""Streaming versions of the jobs, restartable from a checkpoint."""
