"""DataFrame-to-DataFrame building blocks of the catalogue loads and reports."""
