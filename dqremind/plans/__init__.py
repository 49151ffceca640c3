"""End-to-end reminder runs built from the operators."""
