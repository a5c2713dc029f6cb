"""Gaussian mixture models fitted with distributed expectation-maximisation (EM)."""
