"""Column functions: keyword rules, time text and text normalisation."""
