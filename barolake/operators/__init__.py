"""DataFrame transformations; I/O is handled in ``sources``."""
