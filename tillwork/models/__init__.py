"""Models trained on the store's orders and evaluated on held-out orders."""
