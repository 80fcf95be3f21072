"""Column expressions shared by the operators: text typing, game predicates, labels, digests."""
