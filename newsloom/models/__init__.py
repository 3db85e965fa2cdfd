"""Fitted models and the distributed algorithms that train them."""
