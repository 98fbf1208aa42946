"""Batch jobs. Each reads its inputs, commits each output atomically and is safe to rerun after an interruption."""
