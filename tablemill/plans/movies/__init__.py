"""Movie catalogue jobs: genre and tag features, ratings, title search and recommendations."""
