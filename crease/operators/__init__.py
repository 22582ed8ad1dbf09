"""DataFrame-to-DataFrame jobs over the raw feed and the star tables."""
