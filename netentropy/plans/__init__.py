"""End-to-end plans built from the operators: detection, reports, archives and merges."""
