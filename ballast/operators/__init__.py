"""DataFrame-to-DataFrame analytics, one module per domain."""
