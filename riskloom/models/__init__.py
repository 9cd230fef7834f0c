"""Fraud classifiers, novelty models and the packaged detectors built from them."""
