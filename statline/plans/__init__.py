"""Jobs composed from the operators: warehouse builds, report histories, batches."""
