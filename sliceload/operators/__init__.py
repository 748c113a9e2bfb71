"""DataFrame transformations for slicing, reshaping, merging and reconciliation."""
