"""Sources and sinks: raw tables, fetched JSON documents, published tables and text dumps."""
