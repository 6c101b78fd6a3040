"""Column expressions shared by the operators: vocabularies, statistics, encoders."""
