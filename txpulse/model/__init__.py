"""The failure model: category codes, features, holdout split, boosted trees,
evaluation and graded risk alerts."""
