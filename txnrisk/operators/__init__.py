"""DataFrame-to-DataFrame operators.  Column names are parameters; only
bounded results (bin edges, class counts, range cut points, model
parameters) ever reach the Spark driver."""
