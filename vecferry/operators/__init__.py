"""DataFrame transformations for collection rows. Operators never write to a store."""
