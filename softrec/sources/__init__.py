"""Readers for input tables and writers for outputs and artifacts."""
