"""DataFrame transformations that build the star schema: events, dimensions and facts."""
