"""Operators that map variants to gene regions and keywords to genes, and filters that join the two."""
