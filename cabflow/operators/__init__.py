"""DataFrame -> DataFrame operators: cleaning, enrichment, profiling, reports, statistics."""
