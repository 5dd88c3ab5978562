"""Readers and writers: crawl tables, saved pages, posting CSV/JSON, partitioned output."""
