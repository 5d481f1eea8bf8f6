"""Readers and writers: input tables, raw files, CSV exports, documents and incrementally loaded stores."""
