"""DataFrame transformations. The ``by`` parameter lists the grouping columns."""
