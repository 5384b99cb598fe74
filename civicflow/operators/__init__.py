"""DataFrame operators: keying, merging, harmonising, cleaning, aggregating,
reporting and checking service requests."""
