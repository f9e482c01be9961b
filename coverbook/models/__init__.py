"""Statistical models of the insurance book: uncertainty, rating factors, predictions, outliers."""
