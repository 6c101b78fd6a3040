"""DataFrame-in, DataFrame-out operators, generic over column names."""
