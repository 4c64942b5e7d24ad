"""Models trained on the shop's data or imported from external sources."""

# Fixed random seed for reproducible training.
SEED = 7
