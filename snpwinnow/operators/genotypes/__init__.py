"""Operators that derive calls, dosages, allele frequencies, linkage and haplotype blocks from genotype lines."""
