"""Column expressions: tenure numbers, bucket bounds, interest owed, CSV fields."""
