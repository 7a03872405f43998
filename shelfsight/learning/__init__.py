"""Models trained on the catalog. Each job publishes its model and evaluation metrics as a release."""
