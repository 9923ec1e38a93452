"""Marts and reports beyond the daily ones: revenue, customers, orders, baskets and estimates."""
