"""Cleaning jobs, the end-to-end run and the reports built on them."""
