"""Batch jobs: entry points that read stored inputs and overwrite their outputs."""
