"""Column expressions shared by the jobs: geodesy, signing, decoding, formatting."""
