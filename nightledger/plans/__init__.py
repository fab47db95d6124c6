"""Load jobs, from single-table loads to the full nightly pipeline."""
