"""statline: a Spark warehouse and report library for sports scores and betting lines.

Packages:
    functions  column expressions (typing rules, predicates, labels, digests)
    operators  DataFrame-to-DataFrame steps (cleaning, joins, reports, analyses)
    sources    readers and writers (delimited text, zip downloads, JDBC)
    plans      jobs over input folders (warehouse, histories, batches, command line)
    streaming  Structured Streaming ingestion and running aggregates
"""
