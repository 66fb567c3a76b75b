"""DataFrame operators: ordered session scans, features, encoders, statistics and models."""
