"""DataFrame transforms: cleaning, merging, indicators and skew-resistant building blocks."""
