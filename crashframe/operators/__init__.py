"""DataFrame operators: column tidying, frequency tables, rankings, comparisons and checks."""
