"""Training, tuning, persistence and scoring for the review classifiers."""
