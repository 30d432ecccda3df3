"""Jobs that read the input tables, combine operators and store the results."""
