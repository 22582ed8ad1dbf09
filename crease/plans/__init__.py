"""End-to-end jobs: read the feed tables from a folder, run one report."""
