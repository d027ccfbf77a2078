"""DataFrame-to-DataFrame transforms. They do no I/O of their own beyond scratch space."""
