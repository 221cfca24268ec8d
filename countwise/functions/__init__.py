"""Column-to-Column building blocks; every function returns a native Column."""
