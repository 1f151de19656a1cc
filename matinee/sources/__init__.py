"""Readers and writers: Parquet tables, delimited files, Avro, JDBC and versioned outputs."""
