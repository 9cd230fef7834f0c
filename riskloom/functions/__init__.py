"""Column-level building blocks: SQL snippets and small array helpers."""
