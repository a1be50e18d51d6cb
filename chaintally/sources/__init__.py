"""Readers and writers: input tables, block files, JSON lines and the warehouse."""
