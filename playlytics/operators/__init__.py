"""Play operators: lookups, enrichment, reports and analyses, as DataFrame functions."""
