"""Statistical models of fares and traffic."""
