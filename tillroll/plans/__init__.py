"""End-to-end batch jobs that read input, apply operators in order, and write to an output directory."""
