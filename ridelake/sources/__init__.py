"""Scans and sinks: declared-schema table reads, the raw lake, the ledger and report files."""
