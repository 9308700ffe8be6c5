"""Operators that prepare text for training language models: near duplicates, filters, tokens, archives, chat."""
