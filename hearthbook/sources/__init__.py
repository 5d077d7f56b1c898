"""Input schemas, file readers, stored tables and scratch space."""
