"""Batch jobs: rerunnable entry points that write tables and publish them atomically."""
