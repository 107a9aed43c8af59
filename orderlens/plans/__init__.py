"""Relations, reports, checks and batch jobs built from the operators."""
