"""Reports on the store: sales, customers, cohorts, what-if restatements and fast estimates."""
