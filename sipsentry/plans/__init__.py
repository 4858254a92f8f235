"""End-to-end jobs: the daily detection run, its variants, and the sink they write."""
