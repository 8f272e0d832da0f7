"""DataFrame-to-DataFrame operators: generation, cleaning, sessions, chunking."""
