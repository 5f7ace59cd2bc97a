"""End-to-end batch jobs: access log, visit log, message words and records."""
