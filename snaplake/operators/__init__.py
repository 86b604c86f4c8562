"""DataFrame -> DataFrame transformations, lazy and free of I/O."""
