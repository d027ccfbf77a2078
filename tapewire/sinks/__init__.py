"""Output sinks: Parquet tables, a relational database and a document store."""
