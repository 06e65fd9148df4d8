"""I/O for text formats, typed tables, persisted state and the shared scratch directory."""
