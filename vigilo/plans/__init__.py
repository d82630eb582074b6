"""Jobs that read topic tables, run operators and return or write results."""
