"""Reports on sales, stock, customers and order history."""
