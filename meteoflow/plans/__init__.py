"""Plans composed from the operators: the analytics each job runs."""
