"""Spark MLlib models for fund clustering, published returns and leader retention."""
