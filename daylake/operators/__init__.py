"""Table transformations: stamping, day windows, unions, partitions and checks."""
