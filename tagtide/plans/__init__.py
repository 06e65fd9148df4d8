"""Batch jobs: each reads from its input paths, chains operators and writes its outputs."""
