"""Batch workflows that write tables to locations chosen by the caller."""
