"""Prediction and clustering on the data models. Each trained model is saved and reloaded before scoring."""
