"""Column expressions: time-zone-free times, lifecycle vocabularies, text normalisation."""
