"""Sales reports on stores, products, cardholders and baskets."""
