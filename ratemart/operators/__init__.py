"""DataFrame transformations that define the warehouse layers."""
