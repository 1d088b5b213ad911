"""Dashboard and monitoring reports built from the marts and the sync log."""
