"""DataFrame transformations that treat topics and folds as grouping keys."""
