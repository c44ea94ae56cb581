"""Domain steps from raw rows to factor tables and cost estimates."""
