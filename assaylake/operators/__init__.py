"""DataFrame-to-DataFrame transformations that are independent of the data lake's storage location."""
