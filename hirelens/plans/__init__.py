"""Plans: the analysis table, the reports over it, and the crawl jobs."""
