"""Changes to product data, and the pages that editors must update because of them."""
