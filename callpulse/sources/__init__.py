"""Table and stream sources, and folder-table sinks."""
