"""Operators that prepare training text and vectors: near-duplicates, secrets, licences, languages, tokens, mixing."""
