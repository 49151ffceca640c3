"""One function per step of a reminder run; DataFrames in, DataFrames out."""
