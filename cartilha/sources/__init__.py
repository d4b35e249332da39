"""Table sources and sinks: directories, the catalog, connectors and the data lake."""
