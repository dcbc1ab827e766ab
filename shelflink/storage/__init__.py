"""Storage for results: scratch tables, versioned output folders, and bucketed, sorted and keyed tables."""
