"""Readers and writers: raw line files, message topics, folders and counters."""
