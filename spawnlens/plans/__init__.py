"""The reports, season and quality views, jobs, and every query as a function of (spark, root)."""
