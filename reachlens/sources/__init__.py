"""Table schemas, the landing-table decoder and report sinks."""
