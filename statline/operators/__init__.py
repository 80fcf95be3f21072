"""DataFrame-to-DataFrame operators: preparation, joins, reports and analyses."""
