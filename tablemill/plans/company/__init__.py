"""Jobs for company user account, employee and product data."""
