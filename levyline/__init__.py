"""Sales-tax analytics on Spark: typed sale lines, a line-level tax fact, filing summaries and data-quality reports."""
