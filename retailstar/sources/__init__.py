"""Readers for the extracts and earlier dimension loads, with declared schemas."""

from retailstar.sources.extract import (
    read_delta,
    read_delta_stream,
    read_extract,
    read_loaded_customers,
    read_loaded_locations,
    read_loaded_products,
    read_returns,
    table_path,
)

__all__ = ["read_delta", "read_delta_stream", "read_extract", "read_loaded_customers",
           "read_loaded_locations", "read_loaded_products", "read_returns",
           "table_path"]
