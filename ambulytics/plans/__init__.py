"""Jobs that combine several loads and reports."""
