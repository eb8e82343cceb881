"""DataFrame-to-DataFrame operators; each is a plain Spark plan fragment."""
