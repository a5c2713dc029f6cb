"""Structured Streaming jobs that incrementally update tables from endpoint calls, invoices and product changes."""
