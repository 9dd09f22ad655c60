"""DataFrame transformations: message collapsing, dimension merges, lap cleaning, stints,
positions, integrity rules and models."""
