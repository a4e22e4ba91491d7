"""Feed tables, raw loads and stored warehouse layers."""
