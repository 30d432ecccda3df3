"""DataFrame transformations that make up the outreach pipeline."""
