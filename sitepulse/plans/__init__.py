"""Jobs over a folder of extracts: every query as a function of (spark, path), plus publishing jobs."""
