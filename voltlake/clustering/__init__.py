"""Feature scaling, k-means and cluster evaluation metrics for low-dimensional numeric data."""
