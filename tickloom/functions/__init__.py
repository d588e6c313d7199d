"""Column expressions for timestamps, numbers, currency codes and price conversion."""
