"""DataFrame-to-DataFrame operators: time, cleaning, joins and aggregation, counting rules."""
