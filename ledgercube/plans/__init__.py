"""End-to-end report jobs built from the operators."""
