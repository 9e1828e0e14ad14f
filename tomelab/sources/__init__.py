"""Readers and writers: raw records in, typed tables out."""
