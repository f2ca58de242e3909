"""DataFrame operators: cleaning steps and analyses grouped by subject."""
