"""License detection in text, using a prioritized table of signature rules."""
