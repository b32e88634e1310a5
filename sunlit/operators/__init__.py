"""DataFrame operators: cleaning, fitted transforms, folds, models and tuning."""
