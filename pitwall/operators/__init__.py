"""DataFrame-to-DataFrame operators: dedup, ranking, row changes, history, quality."""
