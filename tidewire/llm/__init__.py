"""Operators that turn raw text into training data: cleaning, filtering,
deduplication, decontamination and tokenisation.  Nothing else in the library
imports this package."""
