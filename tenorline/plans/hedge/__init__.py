"""Hedge ineffectiveness at risk: potential losses on the hedged books across a set of rate scenarios."""
