"""DataFrame-to-DataFrame transformations for the recommender, independent of input and output paths."""

USER_MOVIE_KEY = ["user_id", "movie_id"]
