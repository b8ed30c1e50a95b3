"""Jobs for a bookstore chain: integrity checks, loading, reports and stock movements."""
