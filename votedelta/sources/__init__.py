"""Sources and sinks: declared table schemas, Parquet and landed-file readers,
the HTML table scanner, page fetching and the versioned table store."""
