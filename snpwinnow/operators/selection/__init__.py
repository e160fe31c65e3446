"""Score variants against phenotypes and evaluate how well the scores recover known causal variants."""
