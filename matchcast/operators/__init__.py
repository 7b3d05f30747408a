"""DataFrame-to-DataFrame operators: cleaning, the common-column union, profiles and counts."""
