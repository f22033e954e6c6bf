"""Machine learning models trained on the ingested datasets."""
