"""DataFrame-to-DataFrame operators, schema-generic and partitioning-aware."""
