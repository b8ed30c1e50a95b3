"""Points and vectors: parsing, nearest neighbours and classification."""
