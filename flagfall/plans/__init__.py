"""Jobs and analyses for the two taxi fleets, composed from the operators."""
