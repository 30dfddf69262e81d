"""Layer plans: landing -> silver -> gold -> reports, as lazy DataFrames."""
