"""DataFrame-in, DataFrame-out operators: joins, aggregations, rankings, parsers and merges."""
