"""DataFrame transformations for preparing baskets and applying mined patterns."""
