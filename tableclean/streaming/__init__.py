"""Structured Streaming versions of the survey jobs: cleaning, contacts, counters, workbook pickup."""
