"""Readers and writers: the stored tables, raw post JSON, capture lines and report files."""
