"""Classify negative reviews into complaint categories and analyze the results."""
