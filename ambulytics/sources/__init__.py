"""I/O for warehouse tables, delivered files, published results and scratch storage."""
