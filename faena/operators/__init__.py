"""DataFrame operators: cleaning, allocation, costing, the SKU grid, reports and checks."""
