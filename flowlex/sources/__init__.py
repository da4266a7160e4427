"""Readers and writers: raw line tables, traces, comment dumps, lexicons, result files."""
