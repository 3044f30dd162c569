"""Prediction, segmentation and anomaly detection models built on the cleaned events."""
