"""DataFrame-to-DataFrame transformations, independent of where layers are stored."""
