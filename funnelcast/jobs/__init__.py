"""Batch jobs. Each reads from input paths, writes its outputs and is safe to rerun."""
