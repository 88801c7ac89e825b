"""Sources and sinks: parquet tables, the object store, folders of archives."""
