"""DataFrame-to-DataFrame transforms: the building blocks of every job."""
