"""Readers and writers of the warehouse inputs: delimited text, zip downloads, JDBC."""
