"""Storage I/O for tables, documents, shared scratch space and the model registry."""
