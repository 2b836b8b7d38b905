"""Declared schemas, source readers and the versioned warehouse store."""
