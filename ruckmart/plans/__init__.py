"""DataFrame transformations that define the models, from staging to marts."""
