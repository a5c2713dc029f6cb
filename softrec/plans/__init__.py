"""Batch jobs that read inputs, run a pipeline of operators and write to an output directory."""
