"""DataFrame-to-DataFrame operators: staging, quality checks, modelling, storage."""
