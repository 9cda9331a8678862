"""Table schemas, file readers and merge writers."""
