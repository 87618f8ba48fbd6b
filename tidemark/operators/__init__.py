"""DataFrame-to-DataFrame operators.  None of them collects its input."""
