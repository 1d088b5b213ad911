"""Readers that parse landed feed pages, workbooks and logs into typed rows."""
