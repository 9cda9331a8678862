"""End-to-end jobs: each reads the stored tables below ``data_dir`` and returns a DataFrame."""
