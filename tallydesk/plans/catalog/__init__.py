"""The product catalogue, product URLs and paid links."""
