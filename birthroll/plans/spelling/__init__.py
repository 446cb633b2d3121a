"""Letter trends, spelling variants and phonetic groups."""
