"""Readers and parsers: rating log, catalogue lines, rating drops, saved partition files, CSV and zip files."""
