"""Operators that prepare text corpora for language-model training: extraction, filtering,
de-duplication, decontamination, sharding and packing, each over whole tables."""
