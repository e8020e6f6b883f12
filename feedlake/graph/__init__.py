"""Graph algorithms for reply threads and the user engagement network."""
