"""Readers and writers: files, tables, wide-column cell exports, JSON lines, job configs."""
