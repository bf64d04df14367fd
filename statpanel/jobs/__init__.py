"""End-to-end batch jobs. They take paths, combine the operators and write the results."""
