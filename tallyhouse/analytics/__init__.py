"""Reports on the invoice line fact table: revenue, products, customers, returns and baskets."""
