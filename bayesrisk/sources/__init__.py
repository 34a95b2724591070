"""Table readers, CSV / JSON sinks and the model-table store."""
