"""Output sinks: keyed Parquet tables, the catalog, the JSON quarantine and result exports."""
