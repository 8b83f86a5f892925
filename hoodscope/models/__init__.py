"""Models for ratings, categories, inspection risk, forecasting, neighborhood segmentation and record linkage."""
