"""DataFrame-to-DataFrame transformations, independent of input directories and output files."""
