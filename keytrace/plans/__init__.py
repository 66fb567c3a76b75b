"""End-to-end jobs over a folder of log tables, and preset feature pipelines."""
