"""DataFrame transformations. None of them modifies the lake or the warehouse."""
