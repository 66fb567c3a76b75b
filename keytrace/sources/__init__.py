"""Readers, schema checks, cleaning rules and writers for keystroke logs and labels."""
