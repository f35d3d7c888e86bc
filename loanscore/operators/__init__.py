"""DataFrame-to-DataFrame operators of the loan-scoring workflow."""
