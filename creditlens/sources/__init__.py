"""Readers and writers: warehouse extracts, uploaded sheets, landed months."""
