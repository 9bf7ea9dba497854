"""DataFrame operators: sales leaderboards, lookups, charts, data quality,
housing profiles and regression, and detection post-processing."""
