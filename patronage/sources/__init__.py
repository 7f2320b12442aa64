"""Reading, parsing, generating and storing tables."""
