"""Batch jobs. Each writes its tables under an output folder and is safe to interrupt and rerun."""
