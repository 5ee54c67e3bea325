"""DataFrame-to-DataFrame transformations that neither read tables nor write output."""
